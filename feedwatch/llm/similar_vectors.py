"""Near-duplicate embeddings by tiled comparison in the order of principal components.

Vectors of one label are compared in tiles. They are first turned to the axes
of the whole table's principal components, so the leading dimensions carry most
of a product. A tile adds up the products dimension by dimension; what is left
is at most the product of the two suffix norms, and the tile stops as soon as no
pair can reach the threshold. Pairs that stay are decided on the original
vectors in double precision.

Equal vectors are compared once, whatever their number. Tiles are ranges along
the first component, and two tiles that lie further apart than linked vectors
can are never compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm.components import roots
from feedwatch.operators.components import connected_components
from feedwatch.session import new_work_dir

_STEP = 8  # dimensions added between two looks at the bound
_SLACK = 1e-9
TURNED = "first_id long, label string, copies long, vector array<double>, turned array<double>"


def _unit_vectors(embeddings: DataFrame) -> DataFrame:
    """Each distinct vector once, scaled to length 1: first_id, label, copies, vector."""
    vector = F.col("embedding").cast("array<double>")
    found = (embeddings.select("vec_id", F.col("label").cast("string").alias("label"), vector.alias("given"))
             .where("label is not null and given is not null and size(given) > 0")
             .where("not exists(given, x -> x is null or isnan(x) or abs(x) = double('inf'))")
             .withColumn("peak", F.array_max(F.transform("given", F.abs))).where("peak > 0")
             .groupBy("label", "given", "peak").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    scaled = F.transform("given", lambda x: x / F.col("peak"))  # so that squares neither overflow nor vanish
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x * x))
    return (found.withColumn("scaled", scaled).withColumn("norm", norm)
            .select(F.col("first_id").cast("long"), "label", "copies",
                    F.transform("scaled", lambda x: x / F.col("norm")).alias("vector")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = lists.offsets.to_numpy()
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], size)] = lists.flatten().to_numpy()
    return out


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The axes of all unit vectors, by descending share in their products; from sums of products over all rows."""

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            total += x.T @ x
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "v"])

    sums = vectors.select("vector").mapInArrow(products, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v")).collect()
    matrix = np.zeros((width, width))
    for i, j, v in sums:
        matrix[i, j] = v
    return np.linalg.eigh(matrix)[1][:, ::-1].copy()


def linked_pairs(a: np.ndarray, b: np.ndarray, turned_a: np.ndarray, turned_b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors) have a product of at least ``threshold``."""
    left = [np.sqrt(np.maximum(np.cumsum((t * t)[:, ::-1], axis=1)[:, ::-1], 0)) for t in (turned_a, turned_b)]
    total, open_ = np.zeros((len(a), len(b))), None
    width = a.shape[1]
    for at in range(0, width, _STEP):
        total += turned_a[:, at:at + _STEP] @ turned_b[:, at:at + _STEP].T
        if at + _STEP < width:
            rest = left[0][:, at + _STEP, None] * left[1][None, :, at + _STEP]
            open_ = total + rest >= threshold - _SLACK
            if open_.sum() <= open_.size // 16:
                break
        else:
            open_ = total >= threshold - _SLACK
    out = np.zeros(total.shape, bool)
    i, j = np.nonzero(open_)
    for at in range(0, len(i), 20_000):  # decided on the original vectors
        k = slice(at, at + 20_000)
        out[i[k], j[k]] = np.einsum("nd,nd->n", a[i[k]], b[j[k]]) >= threshold
    return out


def _tiled(turned: DataFrame, threshold: float, tile: int) -> DataFrame:
    """``turned`` with ``i`` and ``j``: once for every comparison of two tiles that a vector takes part in."""
    place = F.col("turned")[0]
    count = turned.groupBy("label").agg(F.count("*").alias("n"), F.min(place).alias("low"), F.max(place).alias("high"))
    # The range is cut finely, and runs of cuts that hold about a tile's worth of vectors become a tile.
    cuts = F.greatest(F.lit(1), F.ceil(F.col("n") * 16 / tile)).cast("long")
    cut = F.when(F.col("high") > F.col("low"),
                 F.floor((place - F.col("low")) / (F.col("high") - F.col("low")) * (cuts - F.lit(1)))).otherwise(0).cast("long")
    placed = turned.join(count, "label").withColumn("cut", cut).drop("n", "low", "high")
    held = placed.groupBy("label", "cut").agg(F.count("*").alias("n"), F.min(place).alias("low"), F.max(place).alias("high"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("label").orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A cut with more vectors than a tile is spread over several tiles by a hash.
    held = held.withColumn("first", F.floor(before / tile)).withColumn("spread", F.ceil(F.col("n") / tile).cast("long"))
    salt = F.explode(F.sequence(F.lit(0).cast("long"), F.col("spread") - 1))
    tiles = (held.withColumn("salt", salt).withColumn("t", F.col("first") * 1_000_000 + F.col("salt")).groupBy("label", "t").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6  # two linked unit vectors are at most this far apart
    other = tiles.select("label", F.col("t").alias("u"), F.col("low").alias("l"), F.col("high").alias("h"))
    near = (tiles.join(other, "label").where((F.col("l") <= F.col("high") + reach) & (F.col("low") <= F.col("h") + reach))
            .select("label", "t", "u"))
    salted = (placed.join(held.select("label", "cut", "first", "spread"), ["label", "cut"])
              .withColumn("t", F.col("first") * 1_000_000 + F.pmod(F.xxhash64("first_id"), F.col("spread"))).drop("cut", "first", "spread"))
    return salted.join(near, ["label", "t"]).select(
        "first_id", "label", "copies", "vector", "turned", F.col("t"), F.least("t", "u").alias("i"), F.greatest("t", "u").alias("j"))


def similar_vector_classes(embeddings: DataFrame, threshold: float = 0.93, tile: int = 1024) -> DataFrame:
    """vec_id, n_links (vectors linked directly), component_id (smallest vec_id in reach) and kept.

    Vectors are linked if their labels are equal and not null and their cosine
    is at least ``threshold``. Vectors that are null, empty, all zero, or hold a
    null, NaN or infinite number are linked with nothing, nor are vectors of
    different lengths. A repeated row counts as a copy, linked with the others
    of its id; otherwise ``vec_id`` is taken as unique.
    """
    spark = embeddings.sparkSession
    paths = [new_work_dir(spark, f"similar-vectors-{step}") for step in ("distinct", "turned", "links")]
    _unit_vectors(embeddings).write.parquet(paths[0])
    vectors = spark.read.parquet(paths[0])
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = spark.sparkContext.broadcast(principal_axes(vectors, width))

    def turn(batches):
        for batch in batches:
            x = _matrix(batch.column("vector"), width) @ axes.value
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], names=[*batch.schema.names, "turned"])

    (vectors.withColumn("label", F.concat_ws(":", F.size("vector").cast("string"), "label"))
     .mapInArrow(turn, TURNED).write.parquet(paths[1]))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("first_id")
        ids, copies, t, i, j = (table.column(c).to_numpy() for c in ("first_id", "copies", "t", "i", "j"))
        x, turned = _matrix(table.column("vector"), width), _matrix(table.column("turned"), width)
        one, two = (np.arange(len(t)),) * 2 if i[0] == j[0] else (np.flatnonzero(t == i), np.flatnonzero(t == j))
        links = np.zeros((len(t), len(t)), bool)
        if len(one) and len(two):
            links[np.ix_(one, two)] = linked_pairs(x[one], x[two], turned[one], turned[two], threshold)
        np.fill_diagonal(links, False)
        links |= links.T
        root, found = roots(links), links.any(axis=1)
        return pa.table({"first_id": ids[found], "links": (links @ copies)[found], "root": ids[root[found]]})

    (_tiled(spark.read.schema(TURNED).parquet(paths[1]), threshold, tile)
     .groupBy("label", "i", "j").applyInArrow(compare, "first_id long, links long, root long").write.parquet(paths[2]))
    links = spark.read.schema("first_id long, links long, root long").parquet(paths[2])
    classes = connected_components(links.select("root", "first_id"))
    found = (vectors.select("first_id", "copies").join(links.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left")
             .join(classes, F.col("first_id") == F.col("node"), "left").where("copies > 1 or links is not null")
             .select("first_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    # Copies find their class through the vector they equal.
    same = ["label", "embedding"]
    firsts = (embeddings.select(F.col("vec_id").alias("first_id"), *same).join(found, "first_id")
              .select(*[F.col(c).alias(f"_{c}") for c in same], "n_links", "component_id")
              .dropDuplicates([f"_{c}" for c in same]))  # a row may be repeated
    matched = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return embeddings.select("vec_id", *same).join(firsts, matched, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
