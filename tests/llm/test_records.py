"""Conversation repair, WARC archives and the manifest against plain Python versions on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from statsync.llm import conversations, manifest, warc

TURNS = "conv_id long, turn long, role string, text string, cost string, audit int"


def repaired(marks: str) -> tuple[int, str]:
    """Cheapest edits by trying all of them in the order of their cost and letters."""
    queue = [(0, "", 0, "")]
    while True:
        cost, letters, turn, roles = heapq.heappop(queue)
        if turn == len(marks) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        steps = [(2, "I", 0, "u"), (2, "I", 0, "a")]
        if turn < len(marks):
            mark = marks[turn]
            extra = int(mark.isupper())
            steps.append((3, "D", 1, ""))
            if mark != "-":
                steps += [(extra, "K", 1, mark.lower()), (2 + extra, "R", 1, "u"), (2 + extra, "R", 1, "a")]
        for more, letter, used, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, letters + letter, turn + used, roles + role))


@pytest.mark.parametrize("window", [2, 8])
def test_edits_are_the_cheapest_and_first(monkeypatch, window):
    monkeypatch.setattr(conversations, "WINDOW", window)
    pick = random.Random(5)
    for _ in range(400):
        marks = "".join(pick.choice("suaxSUAX-ua") for _ in range(pick.randrange(7)))
        assert conversations.cheapest_edits(marks) == repaired(marks), marks


def test_edits_of_a_long_conversation():
    cost, letters = conversations.cheapest_edits("sua" + "Uaxa" * 5000)
    assert (cost, letters) == (15_000, "KKK" + "KKRK" * 5000)


def test_conversations_are_audited_and_repaired(spark):
    # Chat turns made up for this test.
    rows = [
        (1, None, "system", "Be brief."), (1, 3, "user", "Why?"), (1, 1, "user", "Hello."), (1, 2, "assistant", "Yes"), (1, 3, "user", "Why?"),
        (2, 1, "assistant", "Hi."), (2, 9, None, "Lost."), (3, 1, "user", None), (3, 2, "tool", " \n"), (None, 5, "user", "Long. " * 50_000), (None, 5, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*row, "x", 7) for row in rows], TURNS).repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.audit_conversations(turns).collect()}
    # Turns 5 of the conversation without an id stand in the order of their roles.
    assert found == {1: (0, 0, 1, 1, 1, 6, "KKKKDI"), 2: (7, 0, 0, 0, 1, 4, "RR"), 3: (0, 2, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 4, "IKKI")}
    left = conversations.repair_conversations(turns).where("conv_id is not null").orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in left] == [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Yes"), (1, 3, "user", "Why?"),
                                        (1, 4, "assistant", ""), (2, 0, "user", "Hi."), (2, 1, "assistant", "Lost.")]
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.digest_conversations(turns).collect()}
    assert digests[2] == hashlib.sha256(b"user:Hi.\nassistant:Lost.").hexdigest() and digests[3] == hashlib.sha256(b"").hexdigest()
    assert conversations.digest_conversations(turns.limit(0)).count() == 0


def test_archives_give_back_every_page(spark, tmp_dir):
    long, short = "<p>é</p>\r\n\r\nWARC/1.1 " * 9000, "<b>" * 9
    pages = [(3, "http://a.example/x y\n", long), (2, None, long), (9, "http://b.example/ü", long), (4, "u", short), (5, "u", short), (6, "u", None), (7, "u", ""),
             (2, None, long), (None, "u", long), (None, "u", "z" * 100), *((k, "u", f"<p>page {k}</p>" * 20) for k in range(100, 700))]
    df = spark.createDataFrame([(*row, "x", b"y") for row in pages], "page_id long, url string, html string, key string, payload binary").repartition(3)
    warc.write_archives(df, f"{tmp_dir}/archives", archive_bytes=100_000)
    expected = []
    for key, _, html in pages:
        body, first = (html or "").encode(), 2 if html == long and key != 2 else None
        expected.append((key and str(key), "revisit" if first else "response", first and str(first), len(body), hashlib.sha256(body).hexdigest(), None if first else body))
    found = [(r.key, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload != b"" else b"")
             for r in warc.read_archives(spark, f"{tmp_dir}/archives").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    uris = {r.key: r.uri for r in warc.read_archives(spark, f"{tmp_dir}/archives", with_payload=False).collect()}
    assert (uris["3"], uris["2"], uris["9"]) == ("http://a.example/x%20y%0A", None, "http://b.example/ü")
    warc.write_archives(df.limit(0), f"{tmp_dir}/none")
    assert warc.read_archives(spark, f"{tmp_dir}/none").count() == 0


def test_archive_shares_a_dictionary(tmp_path):
    records = [warc.page_record(str(k), "u", b"<p>the same words in every page</p>" * 9 + str(k * 7919).encode(), "0" * 64, None, "2025-01-01T00:00:00Z") for k in range(2000)]
    with open(tmp_path / "a.warc.zst", "wb") as out:
        warc.write_archive(out, records)
    with open(tmp_path / "a.warc.zst", "rb") as source:
        assert int.from_bytes(source.read(4), "little") == warc.DICTIONARY_FRAME
        source.seek(0)
        assert [fields["warc-record-id"] for fields, _ in warc.read_archive(source)] == [f"<urn:record:{k}>" for k in range(2000)]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_and_paths(nodes: list[str]) -> tuple[str, list[list]]:
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, k in zip(paths, places):
            run = nodes[k - k % 3:k - k % 3 + 3]
            path.append(("".join(run[:k % 3]), "".join(run[k % 3 + 1:])))
        nodes, places = [sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)], [k // 3 for k in places]
    return nodes[0], paths


def test_manifest_proves_every_document(spark, tmp_dir):
    docs = [(k, "big", f"text {k}") for k in range(2200)] + [(k, f"s{k % 5}", None) for k in range(3000, 3010)]
    docs += [(1, None, ""), (None, None, "é" * 100_000), (7, "S", "same"), (7, "S", "same"), (7, "S", "other"), (-5, "S", "a"), (8, "", "b")]
    df = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, source string, text string, tree string, place int").repartition(5)
    manifest.write_manifest(df, f"{tmp_dir}/manifest", ["doc_id", "text"], carry=("place",))

    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))

    groups: dict = {}
    for row in docs:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [root_and_paths([x[2] for x in sorted(groups[name], key=lambda x: x[:3])]) for name in names]
    root, above = root_and_paths([tree[0] for tree in trees])
    expected = [(x[3], name, x[2], tree[0], root, path + up) for name, tree, up in zip(names, trees, above)
                for x, path in zip(sorted(groups[name], key=lambda x: x[:3]), tree[1])]
    proofs = manifest.read_proofs(spark, f"{tmp_dir}/manifest").withColumn("folded", manifest.folded(F.col("leaf"), F.col("path")))
    rows = proofs.collect()
    assert sorted(((r.key, r.group, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in rows), key=str) == sorted(expected, key=str)
    assert {r.folded for r in rows} == {root} and {r.place for r in rows} == {1}
    changed = proofs.select(manifest.folded(manifest.leaf_digest(F.lit(1)), F.col("path")).alias("r")).distinct().collect()
    assert (root,) not in changed


def test_manifest_of_nothing(spark, tmp_dir):
    manifest.write_manifest(spark.createDataFrame([], "doc_id long, source string, text string"), f"{tmp_dir}/manifest", ["text"])
    assert manifest.read_proofs(spark, f"{tmp_dir}/manifest").count() == 0
