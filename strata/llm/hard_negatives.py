"""Hard negatives for contrastive training, mined exactly.

Anchors are clustered by direction.  For a cluster, the candidates of a block
are sorted once by an upper bound of their inner product with any unit vector
as near to the cluster's centre as its members are.  Every member walks that
shared list from the top and stops when the bound shows that nothing further
down can enter its result.

Candidates lie in cells by direction too.  An anchor visits its own cell first;
what it finds there rules out most other cells by the same bound, and only the
rest are visited.  Candidates never leave their blocks, anchors travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.workspace import run_dir, table_path

# Vectors aimed at per cell, most cells (their centres travel to every task),
# and the vectors and requests that meet in one task.
CELL_VECTORS = 8_192
MAX_CELLS = 1_024
BLOCK_VECTORS = 16_384
BLOCK_REQUESTS = 4_096
# Candidates scored between two looks at the bound.
STRIDE = 1_024

_FOUND = "anchor_id long, slot long, vec_id long, score long"
_NOTHING = pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []})


def _angles(vectors: np.ndarray, lengths: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Angle of each vector to each (unit) centre; a zero vector's is 90°."""
    cosines = vectors @ centres.T / np.maximum(lengths, 1e-300)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def _bound(gap: np.ndarray) -> np.ndarray:
    """Greatest cosine at an angle of ``gap`` or more, with room for rounding."""
    return np.cos(np.clip(gap, 0, np.pi)) + 1e-9


def walk(items: pd.DataFrame, requests: pd.DataFrame, centres: np.ndarray, exact_floats: bool, stride: int) -> pd.DataFrame:
    """The best ``k`` items of one block for each request.

    A request wants items of its anchor's label (``same``) or of others, with a
    score from ``low`` to ``high``; ties go to the smaller id.
    """
    kind = np.float64 if exact_floats else np.int64
    vectors, ids, labels = np.stack(items["v"].to_numpy()).astype(kind), items["vec_id"].to_numpy(), items["label"].to_numpy()
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    out = []
    for home, members in requests.groupby("home"):
        asked = np.stack(members["v"].to_numpy()).astype(kind)
        own = np.sqrt((asked.astype(np.float64) ** 2).sum(axis=1))
        centre = centres[[home]]
        width = _angles(asked, own, centre).max()
        bound = lengths * _bound(_angles(vectors, lengths, centre)[:, 0] - width)
        order = np.argsort(-bound, kind="stable")
        anchor, label, same, low, high, k = (members[c].to_numpy() for c in ("anchor_id", "label", "same", "low", "high", "k"))
        least = low.copy()
        best = np.zeros((0, 3), np.int64)  # member, score, item
        for at in range(0, len(order), stride):
            open_ = np.flatnonzero(own * bound[order[at]] * (1 + 1e-9) + 1e-6 >= least)
            if not len(open_):
                break  # certified: nothing below can enter any result
            part = order[at : at + stride]
            scores = vectors[part] @ asked[open_].T
            fits = (scores >= least[open_]) & (scores <= high[open_])
            fits &= (labels[part][:, None] == label[open_]) == same[open_]
            fits &= ids[part][:, None] != anchor[open_]
            item, member = np.nonzero(fits)
            found = np.stack([open_[member], scores[item, member].astype(np.int64), part[item]], axis=1)
            best = np.concatenate([best, found])
            best = best[np.lexsort((ids[best[:, 2]], -best[:, 1], best[:, 0]))]
            place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
            kept = place < k[best[:, 0]]
            best, place = best[kept], place[kept]
            full = best[place == k[best[:, 0]] - 1]
            least[full[:, 0]] = np.maximum(least[full[:, 0]], full[:, 1])
        slot = members["slot"].to_numpy()
        out.append(pd.DataFrame({"anchor_id": anchor[best[:, 0]], "slot": slot[best[:, 0]], "vec_id": ids[best[:, 2]], "score": best[:, 1]}))
    return pd.concat(out)


class Cells:
    """Vectors (``vec_id``, ``label``, ``v``) stored by cell of direction."""

    def __init__(self, rows: DataFrame, cell_vectors: int = CELL_VECTORS):
        spark = rows.sparkSession
        path = run_dir(spark, "vector_rows")
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
        wanted = min(MAX_CELLS, -(-rows.count() // cell_vectors)) or 1
        centres = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("v").toPandas()["v"]
        centres = np.stack([np.asarray(c, np.float64) for c in centres]) if len(centres) else np.zeros((1, 1))
        self.centres = centres = centres / np.maximum(np.linalg.norm(centres, axis=1), 1e-300)[:, None]

        @F.pandas_udf("struct<home:int,angle:double,length:double>")
        def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                vectors = np.stack(batch.to_numpy()).astype(np.float64)
                lengths = np.sqrt((vectors**2).sum(axis=1))
                angles = _angles(vectors, lengths, centres)
                home = angles.argmin(axis=1)
                yield pd.DataFrame({"home": home.astype(np.int32), "angle": angles[np.arange(len(home)), home], "length": lengths})

        path = run_dir(spark, "vector_cells")
        rows.withColumn("_at", place("v")).select("*", "_at.*").drop("_at").write.parquet(path)
        self.rows = spark.read.parquet(path)
        stats = self.rows.groupBy("home").agg(F.count(F.lit(1)), F.max("angle"), F.max("length")).collect()  # a row per cell
        self.sizes, self.widths, self.lengths = (np.zeros(len(centres)) for _ in range(3))
        for home, *values in stats:
            self.sizes[home], self.widths[home], self.lengths[home] = values
        # Sums of this size are exact in double precision.
        self.exact_floats = bool(self.lengths.max() ** 2 < 2**52)

    def others(self, v: Column, home: Column, least: Column) -> Column:
        """Cells besides ``home`` that may hold a score of ``least`` or more."""
        centres, widths, lengths, sizes = self.centres, self.widths, self.lengths, self.sizes

        @F.pandas_udf("array<int>")
        def reachable(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for vs, homes, needs in batches:
                vectors = np.stack(vs.to_numpy()).astype(np.float64)
                own = np.sqrt((vectors**2).sum(axis=1))
                bound = own[:, None] * lengths * _bound(_angles(vectors, own, centres) - widths) * (1 + 1e-9) + 1e-6
                open_ = (bound >= needs.to_numpy(np.float64)[:, None]) & (sizes > 0)
                open_[np.arange(len(own)), homes.to_numpy()] = False
                yield pd.Series([np.flatnonzero(o).astype(np.int32) for o in open_])

        return reachable(v, home, least)

    def visit(self, requests: DataFrame, cells: Column) -> DataFrame:
        """What each of ``requests`` finds in its ``cells``."""
        spark = self.rows.sparkSession
        path = run_dir(spark, "vector_visits")
        requests.withColumn("cell", F.explode(cells)).write.parquet(path)
        visits = spark.read.parquet(path)
        asked = np.zeros(len(self.centres), np.int64)
        for cell, n in visits.groupBy("cell").count().collect():  # a row per cell
            asked[cell] = n
        parts = np.maximum(1, -(-self.sizes // BLOCK_VECTORS)).astype(int).tolist()
        turns = (-(-asked // BLOCK_REQUESTS)).tolist()  # 0 where nobody comes

        def deal(of: list[int], cell: str, key: Column) -> Column:
            """A row's own share of a cell that is dealt into several."""
            return F.pmod(F.xxhash64(key), F.element_at(F.lit(of), F.col(cell) + 1)).cast("int")

        def each(of: list[int], cell: str) -> Column:
            n = F.element_at(F.lit(of), F.col(cell) + 1)
            return F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")))

        items = self.rows.select("vec_id", "label", "v", F.col("home").alias("cell"))
        items = items.withColumn("part", deal(parts, "cell", F.col("vec_id"))).withColumn("turn", each(turns, "cell"))
        visits = visits.withColumn("turn", deal(turns, "cell", F.col("anchor_id"))).withColumn("part", each(parts, "cell"))
        centres, exact, stride = self.centres, self.exact_floats, STRIDE

        def meet(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            return walk(a, b, centres, exact, stride) if len(a) and len(b) else _NOTHING

        keys = ["cell", "part", "turn"]
        return items.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(meet, _FOUND)

    def best(self, requests: DataFrame) -> DataFrame:
        """The ``k`` best rows for each request, with their ``rank`` from 1.

        ``requests``: ``anchor_id``, ``slot`` (tells an anchor's requests
        apart), ``v``, ``label``, ``home``, ``same``, ``low``, ``high``, ``k``.
        """
        spark = self.rows.sparkSession
        path = run_dir(spark, "vector_near")
        self.visit(requests, F.array("home")).write.parquet(path)
        near = spark.read.parquet(path)
        by = ["anchor_id", "slot"]
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")

        def ranked(found: DataFrame) -> DataFrame:
            limits = requests.select(*by, "k")
            return found.withColumn("rank", F.row_number().over(order)).join(limits, by).filter("rank <= k")

        last = ranked(near).filter("rank = k").select(*by, F.col("score").alias("last"))
        raised = requests.join(last, by, "left").withColumn("low", F.greatest("low", "last")).drop("last")
        far = self.visit(raised, self.others(F.col("v"), F.col("home"), F.col("low")))
        return ranked(near.unionByName(far)).drop("k")


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``v``: components times ``scale``, rounded
    down, in double precision.

    Rows with a null id, label, vector or component, or a non-finite component,
    take no part; of rows that repeat an id the smallest (label, vector)
    counts; shorter vectors are filled up with zeros.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * F.lit(float(scale))))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("v"))).alias("row")).select("vec_id", "row.*")
    size = rows.agg(F.max(F.size("v"))).first()[0] or 0
    return rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("v"))))


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its nearest ``positives`` rows of the same
    label, the nearest ``negatives`` rows of other labels that score between
    ``low`` and ``high`` percent of the positive.

    ``vectors`` holds ``vec_id``, ``label`` and the whole-numbered ``v`` (see
    ``integer_vectors``), one row per id; a score is the inner product, which
    must fit 64 bits.  An anchor without positives, and an empty table, give no
    rows.
    """
    cells = Cells(vectors.select("vec_id", "label", "v"))
    asking = cells.rows.filter(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "v", "home")

    def request(rows: DataFrame, slot: Column, same: bool, least: Column, most: Column, k: int) -> DataFrame:
        return rows.select(
            "anchor_id", "label", "v", "home", slot.cast("long").alias("slot"), F.lit(same).alias("same"),
            least.cast("long").alias("low"), most.cast("long").alias("high"), F.lit(k).alias("k"),
        )

    spark = vectors.sparkSession
    path = run_dir(spark, "positives")
    widest = F.lit(2**62)
    cells.best(request(asking, F.lit(0), True, -widest, widest, positives)).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).write.parquet(path)
    pairs = spark.read.parquet(path)
    part = F.col("positive_score")
    exact = "cast(positive_score as decimal(20, 0))"  # products may pass 64 bits
    least, most = F.expr(f"ceil({exact} * {low} / 100)"), F.expr(f"floor({exact} * {high} / 100)")
    wanted = request(asking.join(pairs.filter(part >= 0), "anchor_id"), F.col("positive_id"), False, least, most, negatives)
    found = cells.best(wanted).withColumnRenamed("slot", "positive_id")
    return found.join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def run_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, after giving every seventh the
    next label, as noisy labels would."""
    rows = integer_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)
