"""Shards of bounded size by extendible hashing.

A directory maps the first bits of a document's hash to its shard.  All shards begin as one;
only those over the byte limit are split on a further bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.common import materialise, unused_name
from churnflow.operators.broadcast import broadcast_if_small
from churnflow.session import work_dir

_STEP, _BITS = 12, 60


def _hash() -> Column:
    """60 bits that place a document: half from its id, half from id and text, so that the
    rows of a much repeated id can be told apart."""
    half = lambda h: F.shiftrightunsigned(h, 34)
    return F.shiftleft(half(F.xxhash64("doc_id")), 30).bitwiseOR(half(F.xxhash64("doc_id", "text")))


def plan_shards(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """``depth, cell, shard, shard_bytes``: the directory for rows of ``hash, n_bytes``.

    ``cell`` is the first ``depth`` bits of a hash and ``shard`` the bits its shard is named
    by.  Sizes are added up for 12 further bits at a time, for every number of bits at once;
    a shard is the shortest run of bits whose documents fit.  Only what does not fit after 12
    bits goes on to the next.
    """
    found, rest, above = None, sizes, 0
    while True:
        depth = above + _STEP
        cells = materialise(rest.groupBy(F.shiftrightunsigned("hash", _BITS - depth).alias("cell"))
                            .agg(F.sum("n_bytes").alias("n_bytes")), "shard-cells")
        nodes = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("bits")).withColumn(
            "node", F.expr(f"shiftrightunsigned(cell, {depth} - bits)"))
        sums = nodes.groupBy("bits", "node").agg(F.sum("n_bytes").alias("shard_bytes"))
        last = depth == _BITS
        best = (nodes.join(sums, ["bits", "node"]).where((F.col("shard_bytes") <= max_bytes) | (F.lit(last) & (F.col("bits") == depth)))
                .groupBy("cell").agg(F.min(F.struct("bits", "node", "shard_bytes")).alias("b")))
        entries = materialise(best.select(
            F.lit(depth).alias("depth"), "cell",
            F.expr("if(b.bits = 0, '', lpad(bin(b.node), b.bits, '0'))").alias("shard"), "b.shard_bytes"), "shard-directory")
        found = entries if found is None else found.unionByName(entries)
        large = materialise(cells.join(entries, "cell", "left_anti").select("cell"), "oversized-cells")
        if last or large.isEmpty():
            return found
        rest = (rest.withColumn("cell", F.shiftrightunsigned("hash", _BITS - depth))
                .join(broadcast_if_small(large), "cell", "left_semi").drop("cell"))
        above = depth


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """``docs`` with ``shard`` (its hash bits as text) and ``shard_bytes`` (of all its texts).

    No shard exceeds ``max_bytes``, but for a single larger document or exact repeats of one
    row, which no hash can part.  A null text has 0 bytes; an empty table gives no rows.
    Earlier columns named ``shard`` and ``shard_bytes`` are replaced, all others kept.
    """
    sizes = materialise(docs.select(_hash().alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                                    .alias("n_bytes")), "document-sizes")
    directory = plan_shards(sizes, max_bytes)
    depths = [r.depth for r in directory.select("depth").distinct().orderBy("depth").collect()]
    hashed, depth, cell = [unused_name(docs, name) for name in ("hash", "depth", "cell")]
    placed = docs.select(*[c for c in docs.columns if c.lower() not in ("shard", "shard_bytes")], _hash().alias(hashed))
    probes = F.array(*[F.struct(F.lit(d).alias(depth), F.shiftrightunsigned(hashed, _BITS - d).alias(cell)) for d in depths])
    if depths:
        placed = placed.select("*", F.inline(probes))
    else:
        placed = placed.withColumns({depth: F.lit(0), cell: F.lit(0).cast("long")})
    directory = directory.withColumnsRenamed({"depth": depth, "cell": cell})
    return placed.join(broadcast_if_small(directory), [depth, cell]).drop(depth, cell, hashed)


def write_shards(docs: DataFrame, max_bytes: int, path: str | None = None) -> DataFrame:
    """Write each shard as one Parquet file in a folder ``shard=<bits>`` and return the written
    table.  The path defaults to a fresh folder of the shared storage."""
    path = path or work_dir(docs.sparkSession, "llm/shards")
    placed = assign_shards(docs, max_bytes).withColumn("shard", F.concat(F.lit("s"), "shard"))
    (placed.repartition("shard").write.partitionBy("shard").option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
