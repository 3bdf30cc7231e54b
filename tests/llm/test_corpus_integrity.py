"""Repeated lines, manifests and hard negatives against plain versions, on small rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives, line_dedup, manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- repeated lines

@pytest.fixture(scope="module")
def pages():
    """Texts of lines that repeat within and across documents, differ in case or blanks, or are too short."""
    rng = random.Random(4)
    pool = ["Subscribe to our letter", "  subscribe TO our letter\t", "ÉCLAIR au chocolat", "éclair au chocolat", "short", "ninechars", "nine chars", "äöüäöüäöü", "äöüäöüäöüä", "", " \x0b "]
    pool += [f"line number {i} of the pool" for i in range(40)]
    rows = [(i * 17 % 90, "\n".join(rng.choices(pool, k=rng.choice([1, 2, 5, 30])))) for i in range(90)]
    # Repeated rows, rows that share an id, rows without an id, no text, and a very long text.
    rows += [rows[3], (rows[5][0], "another text of this id\n" + pool[0]), (None, pool[0] + "\nonly without an id"), (None, "only without an id"), (95, None), (96, ""), (97, "x\n" * 200_000 + "\n".join(pool) * 500)]
    return rows


def plain_lines(rows):
    last = float("inf")
    keys = lambda t: [line.strip(" \t\n\v\f\r").encode().lower().decode() for line in (t or "").split("\n")]
    first = {}
    for i, t in rows:
        for key in keys(t):
            if len(key) >= 10:
                first[key] = min(first.get(key, last), last if i is None else i)
    for i, t in rows:
        kept = [line for line, key in zip((t or "").split("\n"), keys(t), strict=True) if len(key) < 10 or first[key] == (last if i is None else i)]
        n = (t or "").count("\n") + 1
        yield i, n, n - len(kept), "\n".join(kept)


def test_repeated_lines(spark, pages):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in pages], "doc_id long, text string, part int, keep string")
    key = lambda r: (r[0] is None, *map(str, r))
    for parts in (1, 7):
        got = [tuple(r) for r in line_dedup.drop_repeated_lines(docs.repartition(parts)).collect()]
        assert sorted(got, key=key) == sorted(plain_lines(pages), key=key)


def test_bitmaps_tell_which_lines_stay(spark):
    docs = spark.createDataFrame([(1, "a repeated line\nb"), (2, "c\nA Repeated Line \nd")], "doc_id long, text string")
    got = {r.doc: line_dedup.read_bitmap(r.keep, r.n_lines).tolist() for r in line_dedup.keep_bitmaps(docs).collect()}
    assert got == {1: [True, True], 2: [True, False, True]}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- manifests

def plain_tree(nodes):
    """Top of a tree and each leaf's siblings, level by level."""
    siblings, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        runs = [level[k : k + 8] for k in range(0, len(level), 8)]
        for leaf, place in enumerate(at):
            siblings[leaf].append("".join(x for k, x in enumerate(runs[place // 8]) if k != place % 8))
            at[leaf] = place // 8
        level = [sha("".join(run)) for run in runs]
    return level[0], ["".join(s) for s in siblings]


def plain_manifest(rows):
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaves = {}
    for doc_id, lang, text in rows:
        leaves.setdefault(lang, []).append((doc_id is not None, doc_id or 0, sha(value(doc_id) + value(lang) + value(text))))
    langs = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    tops = {lang: plain_tree([leaf for _, _, leaf in sorted(leaves[lang])]) for lang in langs}
    root, above = plain_tree([tops[lang][0] for lang in langs])
    for lang, more in zip(langs, above, strict=True):
        for (known, doc_id, leaf), own in zip(sorted(leaves[lang]), tops[lang][1], strict=True):
            yield doc_id if known else None, leaf, tops[lang][0], root, sha(own + more)


def check(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, lang string, text string, n int, tree string").repartition(3)
    tampered = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest.check_manifest(docs, ["doc_id", "lang", "text"], {"text": tampered}).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted([tuple(r[:5]) for r in got], key=key) == sorted(plain_manifest(rows), key=key)
    texts = {(r[0], r[2]) for r in rows}
    for r in got:
        changed = r.doc_id is not None and r.doc_id % 3 == 0 and any(i == r.doc_id and t is not None and t != t.lower() for i, t in texts)
        assert r.verified == (r.folded_root == r.root) == (not changed)


def test_manifest_of_trees_of_all_heights(spark):
    rng = random.Random(6)
    sizes = {None: 9, "": 1, "de": 8, "en": 700, "é": 65, "zz": 2}
    ids = iter(rng.sample(range(10_000), sum(sizes.values())))
    rows = [(next(ids), lang, rng.choice(["Text", "text", "", None, "ü"])) for lang, n in sizes.items() for _ in range(n)]
    check(spark, rows)


def test_manifest_of_odd_rows(spark):
    check(spark, [(1, "en", "A")])
    check(spark, [(None, "en", "A"), (None, None, None), (5, "en", "b"), (5, "en", "b"), (5, "en", None), (6, "en", "Long " * 300_000)])
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.check_manifest(none, ["doc_id", "text"], {}).count() == 0


# ---------------------------------------------------------------- hard negatives

def plain_negatives(rows, anchors):
    sound = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    for a, label, v in (r for r in sound if anchors(r[0])):
        scored = sorted((-int(v @ w), i, other) for i, other, w in sound if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            yield from ((a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1))


@pytest.fixture
def small_trees(monkeypatch):
    """Sizes that make a few hundred vectors fill several cells, shards, levels and blocks."""
    for name, size in {"SAMPLE": 50, "SHARD": 40, "LEAF": 4, "FAN": 3, "ANCHORS": 20}.items():
        monkeypatch.setattr(hard_negatives, name, size)


def vectors():
    rng = np.random.default_rng(8)
    near = rng.normal(size=(6, 5))
    rows = [(i, int(rng.integers(4)), (near[i % 6] + rng.normal(size=5) * rng.choice([0.01, 0.3, 1])).tolist()) for i in range(300)]
    # A third of the vectors are equal; some are zero, unsound or have no label.
    rows += [(i, i % 3, near[0].tolist()) for i in range(300, 450)]
    return rows + [(450, 1, [0.0] * 5), (451, None, [1.0] * 5), (452, 1, None), (453, 1, [1.0, None, 0.0, 0.0, 0.0]), (454, 1, [float("nan")] * 5), (455, 1, []), (None, 1, [1.0] * 5), (456, 9, [3.0] * 5)]


def test_hard_negatives(spark, small_trees):
    rows = vectors()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<double>, id string, cell int").repartition(3)
    got = sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(table, "vec_id % 9 = 0").collect())
    want = sorted(plain_negatives(rows, lambda i: i % 9 == 0))
    assert want and got == want


def test_hard_negatives_of_repeated_rows_and_empty_tables(spark):
    rows = vectors()[:60]
    schema = "vec_id long, label int, embedding array<double>"
    got = sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(spark.createDataFrame(rows + rows[:20], schema), "vec_id < 5").collect())
    assert got == sorted(plain_negatives(rows, lambda i: i < 5))
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], schema), "true").count() == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), "false").count() == 0


def test_tree_bounds_hold(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(2000, 6)) * rng.uniform(0, 50, size=(2000, 1))
    sphere = hard_negatives.Sphere(np.sqrt((points**2).sum(axis=1).max()))
    order, centres, angles, spans = hard_negatives.grow(sphere.place(points))
    anchors = rng.normal(size=(20, 6))
    low, high = sphere.bounds(anchors, centres, angles)
    scores = anchors @ points[order].T
    assert sorted(order) == list(range(2000)) and len(spans) > 8
    for node, (first, last, _, _) in enumerate(spans):
        assert (low[:, node] <= scores[:, first:last].min(axis=1)).all() and (high[:, node] >= scores[:, first:last].max(axis=1)).all()
