"""The document manifest against a tree built in one piece.  All documents are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from roadcast.llm.merkle_manifest import verify_copies

DOCS = "doc_id long, source string, lang string, n_chars long, text string, copied string, tree string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and the siblings before and after each leaf's ancestors."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for member in below[i]:
                    paths[member].append(("".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])))
        nodes, below = ["".join(nodes[i] for i in run) for run in runs], [sum((below[i] for i in run), []) for run in runs]
        nodes = [sha(n) for n in nodes]
    return nodes[0], paths


def expected_rows(docs) -> list[tuple]:
    by_source: dict = {}
    for doc_id, source, lang, n, text, copied, _ in docs:
        by_source.setdefault(source, []).append(
            (doc_id, leaf(doc_id, source, lang, n, text), leaf(doc_id, source, lang, n, copied)))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([x[1] for x in sorted(by_source[s], key=lambda x: (x[0] is not None, x))]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    rows = []
    for source, above in zip(names, upper):
        for (doc_id, digest, node), path in zip(sorted(by_source[source], key=lambda x: (x[0] is not None, x)),
                                                trees[source][1]):
            for before, after in path + above:
                node = sha(before + node + after)
            proof = sha("".join(b + a for b, a in path + above))
            rows.append((doc_id, digest, trees[source][0], root, proof, node, node == root))
    return rows


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1}, {"": 82, "a": 4, "é": 243, None: 7, "hot": 700},
                                   {f"s{i}": 1 + i % 3 for i in range(100)}])
def test_manifest_equals_a_tree_built_in_one_piece(spark, sizes):
    docs, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            i += 1
            text = None if i % 11 == 0 else f"línea {i}\n" * (i % 3)
            docs.append((i * 7919 % 10007, source, None if i % 5 == 0 else "es", i, text,
                         text if i % 2 or text is None else text.replace("\n", ""), "x"))
    got = verify_copies(spark.createDataFrame(docs, DOCS), "copied").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected_rows(docs))


def test_repeated_rows_keep_a_proof_each(spark):
    docs = [(1, "a", "en", 1, "x", "x", "t")] * 5 + [(2, "a", None, None, None, None, None)]
    got = verify_copies(spark.createDataFrame(docs, DOCS), "copied").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected_rows(docs)) and all(r.verified for r in got)


def test_one_changed_character_is_noticed(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
                                   F.lit(4).alias("n_chars"), F.lit("text").alias("text"),
                                   F.when(F.col("id") == 77, "texT").otherwise("text").alias("a.b"))
    assert [r.doc_id for r in verify_copies(docs, "a.b").where("not verified").collect()] == [77]


def test_an_empty_table_has_no_rows(spark):
    assert verify_copies(spark.createDataFrame([], DOCS), "copied").collect() == []
