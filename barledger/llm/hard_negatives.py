"""Hard negatives: for an anchor and a similar vector of its label, the closest vectors of other labels.

Scores are inner products of whole numbers and have to be exact, while fast matrix products
work on rounded floats. So vectors are reduced modulo several small primes; products of the
remainders stay below the 24 bits that a float holds exactly, and the remainders of a score
determine the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.session import checkpointed

SCALE = 256
ROWS_AT_ONCE = 1024
# Remainders lie within 125 of 0, so this many products of them add up to less than 2**24.
COLUMNS_AT_ONCE = 1024
PRIMES = [p for p in range(251, 100, -2) if all(p % d for d in range(3, 16, 2))]
# Scores up to here can be told apart and compared in percent with 64-bit numbers.
LARGEST_SCORE = 1 << 55

BLOCKS = "block long, ids array<long>, labels array<long>, width int, most long, vectors binary"


def _remainders(x: np.ndarray, prime: int) -> np.ndarray:
    half = prime // 2
    return ((x + half) % prime - half).astype(np.float32)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers, exactly."""
    bound = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if bound > LARGEST_SCORE:
        raise ValueError(f"inner products up to {bound} are too large; scale the vectors down")
    total, whole = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        # What is missing from the score so far is a multiple of the earlier primes' product.
        found = np.zeros((len(a), len(b)), np.int64)
        for at in range(0, a.shape[1], COLUMNS_AT_ONCE):
            part = slice(at, at + COLUMNS_AT_ONCE)
            found += (_remainders(a[:, part], prime) @ _remainders(b[:, part], prime).T).astype(np.int64)
        total += whole * ((found - total) % prime * pow(whole, -1, prime) % prime)
        whole *= prime
        if whole > 2 * bound:
            break
    return np.where(total > whole // 2, total - whole, total)


def _blocks(scale: int):
    """Packs (id, label, vector) rows into blocks of whole-number vectors, ordered by id."""
    def pack(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda r: r[0])
        width = max(len(r[2]) for r in rows)
        vectors = np.zeros((len(rows), width))
        for i, r in enumerate(rows):
            vectors[i, :len(r[2])] = r[2]
        vectors = np.floor(scale * vectors)
        most = np.abs(vectors).max(initial=0)
        if most >= 1 << 31:
            raise ValueError(f"components up to {most} are too large; scale the vectors down")
        return pa.RecordBatch.from_pylist([{
            "block": rows[0][0], "ids": [r[0] for r in rows], "labels": [r[1] for r in rows], "width": width,
            "most": int(most), "vectors": vectors.astype(np.int32).tobytes()}],
            pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())),
                       ("width", pa.int32()), ("most", pa.int64()), ("vectors", pa.binary())]))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            vectors = batch.column(2)
            ends = vectors.offsets.to_numpy()
            flat = vectors.values.to_numpy(zero_copy_only=False)
            for i, (key, label) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                rows.append((key, label, flat[ends[i]:ends[i + 1]].astype(np.float64)))
                if len(rows) == ROWS_AT_ONCE:
                    yield pack(rows)
                    rows = []
        if rows:
            yield pack(rows)
    return blocks


def _matrix(row: dict, side: str, width: int) -> np.ndarray:
    found = np.frombuffer(row[f"vectors_{side}"], np.int32).reshape(-1, row[f"width_{side}"]).astype(np.int64)
    return np.pad(found, ((0, 0), (0, width - found.shape[1])))


def _scored(row: dict) -> tuple[np.ndarray, ...]:
    """Ids and labels of a pair of blocks, and the score of every anchor with every row."""
    width = max(row["width_a"], row["width_r"])
    ids = [np.array(row[f"{name}_{side}"], np.int64) for side in "ar" for name in ("ids", "labels")]
    return *ids, exact_products(_matrix(row, "a", width), _matrix(row, "r", width))


_NONE = np.int64(-(1 << 62))


def _positives(count: int):
    """Each anchor's ``count`` highest-scoring rows of its label within a block."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors, own, ids, labels, scores = _scored(row)
                scores[(own[:, None] != labels) | (anchors[:, None] == ids)] = _NONE
                best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                score = np.take_along_axis(scores, best, axis=1)
                a, k = np.nonzero(score != _NONE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(a), row["block_a"])), pa.array(anchors[a]), pa.array(ids[best[a, k]]),
                     pa.array(score[a, k])], names=["block", "anchor_id", "positive_id", "positive_score"])
    return find


def _negatives(count: int, percent: int):
    """For each positive, the first ``count`` rows of other labels within a block whose score is in its window."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors, own, ids, labels, scores = _scored(row)
                scores[own[:, None] == labels] = _NONE
                order = np.argsort(-scores, axis=1, kind="stable")
                falling = -np.take_along_axis(scores, order, axis=1)
                place = {key: i for i, key in enumerate(anchors.tolist())}
                found = []
                for p in row["positives"]:
                    a, top = place[p["anchor_id"]], p["positive_score"]
                    start = np.searchsorted(falling[a], -top)
                    for k in range(start, min(start + count, len(ids))):
                        score = -int(falling[a, k])
                        if 100 * score < percent * top or score == _NONE:
                            break
                        found.append((p["anchor_id"], p["positive_id"], top, int(ids[order[a, k]]), score))
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[
                    "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return find


def _first(found: DataFrame, group: list[str], score: str, key: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: int = SCALE) -> DataFrame:
    """Hard negatives of every anchor and positive.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. ``anchors`` is a condition that says which rows are anchors. An
    anchor's positives are its ``positives`` highest-scoring other rows of the same label. The
    negatives of a positive are the ``negatives`` highest-scoring rows of other labels that
    score at least ``percent`` % of the positive's score and no more than it. A score is the
    inner product of the vectors, with every component times ``scale`` rounded down.
    Ties go to the smaller id.

    Rows without id, label or vector take no part, nor do those with a component that is null
    or not finite. Of rows with the same id one takes part, the smallest by label and vector. A
    vector that is shorter than another counts as ending in zeros. An empty table gives an empty
    result; other columns are ignored. Components or scores beyond what 64-bit numbers
    can compare raise an error.

    Rows and anchors are packed into blocks of bounded size, and every block of anchors meets
    every block of rows. Only the best rows of each pair of blocks are passed on.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    one = rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), anchors.alias("anchor"))).alias("row"))
    one = checkpointed(one.select("id", "row.*"))
    packed = lambda some: checkpointed(some.select("id", "label", "vector").mapInArrow(_blocks(scale), BLOCKS))
    side = lambda blocks, name: blocks.select(*[F.col(c).alias(f"{c}_{name}") for c in blocks.columns if c != "positives"],
                                              *[c for c in blocks.columns if c == "positives"])
    queries = one.where("anchor")
    tasks = 1 + queries.count() // ROWS_AT_ONCE
    queries = packed(queries.coalesce(tasks))
    blocks = side(packed(one), "r")

    near = blocks.crossJoin(side(queries, "a")).mapInArrow(
        _positives(positives), "block long, anchor_id long, positive_id long, positive_score long")
    chosen = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    # At most ROWS_AT_ONCE * positives entries a block.
    chosen = chosen.groupBy("block").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("positives"))
    wanted = checkpointed(queries.join(chosen, "block").coalesce(tasks))
    hard = blocks.crossJoin(side(wanted, "a")).mapInArrow(
        _negatives(negatives, percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
