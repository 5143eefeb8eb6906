"""Pages, vectors and messages, on small rows with odd cases."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa

from estatelens.llm import embedding_links as vectors_of
from estatelens.llm.embedding_links import embedding_links
from estatelens.llm.quotations import link_quotations
from estatelens.llm.url_rules import judge_urls
from estatelens.llm.web_archive import read_archives, write_archives


def test_longest_rule_wins(spark):
    rules = [("org", "/", "allow"), ("example.org", "/en/1", "block"), ("example.org", "/en/", "allow"), ("Example.org", "/en/1", "allow")]
    urls = ["http://a.EXAMPLE.org/en/12?x=/en/", "https://example.org/en/2", "https://badexample.org/en/1", "ftp://org", None, "no url", "http://example.org#/en/1", "http://example.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "rule int, url string").withColumnRenamed("rule", "page_id")
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [
        ("a.example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "example.org/en/", "allow"),
        ("badexample.org", "/en/1", "org/", "allow"),
        ("org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("example.org", "", None, "allow"),
        ("example.com", "/", None, "allow"),
    ]
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_hosts_of_many_labels(spark):
    rules = [("a.b.c", "/", "block"), ("c", "/x", "block"), ("c", "/", "allow")]
    urls = ["http://" + "a." * 200_000 + "b.c/", "http://" + "." * 200_000 + "c/x", "http://b.c/", "http://" + "a" * 300_000, "http://./" + "y" * 300_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert [r.rule for r in judge_urls(pages, rules).orderBy("page_id").collect()] == ["a.b.c/", "c/x", "c/", None, None]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_rules_equal_a_plain_search(spark):
    rng = np.random.default_rng(8)
    some = lambda parts, most: [str(p) for p in rng.choice(parts, rng.integers(1, most))]
    rules = {(".".join(some(["a", "b", "ab"], 4)), "/" + "".join(some(["a", "/"], 4))): str(rng.choice(["allow", "block"])) for _ in range(25)}
    parts = [(".".join(some(["a", "b", "ab"], 6)), "/" + "".join(some(["a", "/"], 7))) for _ in range(300)]
    pages = spark.createDataFrame([(i, f"x://{host}{path}?a") for i, (host, path) in enumerate(parts)], "page_id int, url string")
    for r in judge_urls(pages, [(*rule, verdict) for rule, verdict in rules.items()]).collect():
        host, path = parts[r.page_id]
        fits = [(len(h) + len(p), len(h), h, p) for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        best = max(fits, default=None)
        assert (r.rule, r.verdict) == ((best[2] + best[3], rules[best[2:]]) if best else (None, "allow"))


def test_archives_round_trip(spark, scratch_dir):
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", None, "", "x", "x", "x" * 100_000, "<p>é</p>\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}", text) for i, text in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages, os.path.join(scratch_dir, "warc"))
    found = {r.page_id: r for r in read_archives(spark, os.path.join(scratch_dir, "warc")).collect()}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        last = max(k for k, other in enumerate(html) if (other or "") == (text or ""))
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", last))
        assert bytes(r.content) == (payload if i == last else b"")


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[i % 12] + rng.standard_normal(16) * 0.05 * (i % 7)).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[0], vectors[0], [1.0, 2.0]]
    rows = [(i, v, (i % 12) % 3) for i, v in enumerate(vectors)] + [(300 + k, v, 0) for k, v in enumerate(odd)] + [(400, vectors[0], None)]
    found = {r.vec_id: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows if v and None not in v and np.isfinite(v).all() and np.any(v) and label is not None}
    label = {i: x for i, _, x in rows}
    links = {i: [j for j in unit if j != i and label[i] == label[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93] for i in unit}
    total = sum(map(len, links.values()))
    assert total * 0.95 <= sum(r.n_links for r in found.values()) <= total
    assert all(found[i].n_links <= len(links.get(i, [])) for i in found) and len(found) == len(rows)
    assert all(found[i].component_id == i for i in (300, 301, 302, 303, 304, 307, 400))


def planted_recall(size: int, pairs: int, cosine: float) -> float:
    """The share of planted pairs that stand near each other in some pass over ``size`` vectors of one label."""
    rng = np.random.default_rng(3)
    units = rng.standard_normal((size, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    first, aside = units[:pairs], units[pairs : 2 * pairs]
    aside = aside - (aside * first).sum(axis=1, keepdims=True) * first
    units[pairs : 2 * pairs] = cosine * first + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(size + 1, dtype=np.int32) * 64), pa.array(units.ravel()))
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(np.zeros(size, np.int64)), lists], ["vec_id", "label", "unit"])
    found, place = np.zeros(pairs, bool), np.empty(size, np.int64)
    for keyed in vectors_of._keys(vectors_of.passes_for(size))([batch]):
        place[np.argsort(keyed["key"].to_numpy(), kind="stable")] = np.arange(size)
        found |= np.abs(place[:pairs] - place[pairs : 2 * pairs]) <= vectors_of.NEIGHBOURS
    return found.mean()


def test_large_labels_lose_no_more_pairs():
    assert planted_recall(100_000, 4000, 0.935) > 0.99


def test_conversations_follow_quotes(spark):
    # Made-up mail.
    rows = [
        (1, "Shall we meet on Monday?"),
        (2, "> Shall we  meet on monday?\n\nYes, at ten."),
        (5, "> > Shall we meet on Monday?\n>\n> Yes, at ten.\n\nFine."),
        (6, ">Shall we meet on Monday?\nNo."),
        (7, None),
        (8, "> nobody wrote this\nHello"),
        (9, ""),
    ]
    found = {r.message_id: r for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in found.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 5: (1, 2, 2), 6: (1, 1, 1), 7: (7, 0, None), 8: (8, 0, None), 9: (9, 0, None),
    }
    assert found[5].text == "Fine." and found[7].text == ""


def test_replies_find_their_own_copy(spark):
    # Made-up mail: two conversations open alike, and many messages end in the same long phrase.
    phrase = "With kind regards from all of us at the office"
    rows = [
        (1, "Any news?"),
        (2, "> Any news?\n\nNot yet."),
        (3, "Any news?"),
        (4, "> Any news?\n\nNot yet."),
        (5, f"Lunch?\n\n{phrase}"),
        (6, f"Dinner?\n\n{phrase}"),
        (7, f"> Lunch?\n>\n> {phrase}\n\nYes."),
        (8, "Rain?"),
        (9, "> Rain?\n\nNot yet."),
        (10, "> > Any news?\n> Not yet.\n\nThen wait."),
    ]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: 1, 3: None, 4: 3, 5: None, 6: None, 7: 5, 8: None, 9: 8, 10: 4}


def test_replies_may_quote_a_part(spark):
    # Made-up mail: single sentences are quoted, with other line breaks, below lines that name their writer.
    rows = [
        (1, "The roof leaks. Could you send\nsomebody on Monday? The garage is fine."),
        (2, "The heating is broken. Please call me."),
        (3, "Hello,\nOn Friday, Ann wrote:\n> Could you send somebody\n> on Monday?\n\nYes, at ten. Is the key there?"),
        (4, "On Saturday, Bob Example\n<bob@mail.example> wrote:\n\n> Is the key there?\n\nIt is."),
        (5, "Am Montag schrieb Bob:\n> On Friday, Ann wrote:\n> > Could you send somebody on Monday?\n>\n> Yes, at ten.\n\nGood."),
        (6, "I doubt this:\n> The heating is broken.\n"),
        (7, "> wrote:\nwrote:"),
    ]
    messages = spark.createDataFrame(rows, "message_id long, text string")
    found = {r.message_id: (r.parent_id, r.text) for r in link_quotations(messages).collect()}
    assert found[3] == (1, "Hello,\n\nYes, at ten. Is the key there?")
    assert found[4] == (3, "It is.")
    assert found[5][0] == 3 and found[5][1] == "Good."
    assert found[6] == (2, "I doubt this:") and found[7] == (None, "wrote:")
    assert link_quotations(messages.limit(0)).count() == 0
    twice = link_quotations(messages.unionByName(messages)).collect()
    assert {r.message_id: (r.parent_id, r.text) for r in twice} == found and len(twice) == len(rows)


def test_long_mail_is_linked(spark):
    # Made-up mail of 200,000 sentences, quoted whole and in part.
    long = " ".join(f"Sentence {i} is here." for i in range(200_000))
    rows = [(1, long), (2, f"> {long}\n\nRead."), (3, "> Sentence 777 is here.\n\nWhy?"), (4, "> Read.\n\nThanks.")]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: 1, 3: 1, 4: 2}
