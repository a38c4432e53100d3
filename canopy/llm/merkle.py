"""Merkle manifest of a dataset: one root for all rows, a subroot per part, and a proof for every row.

The leaves of a part stand in the order of their ids, but rows are not sorted for it.
The ids of a part become a compressed bitmap: words of 64 ids, empty ones left out,
merged before the shuffle. A directory of popcounts over these words, built in steps of
at most 1024 entries, answers how many ids lie below any id, which is the leaf's place.

Nodes are then reduced two by two; the last one of an odd level is hashed alone. 256
neighbouring places share a row that holds their digests in an array by slot, so one
shuffle reduces eight levels. The subroots, in the order of their parts, are reduced alike.

``rows``: part STRING, id BIGINT, leaf STRING (a digest in hex) and any further columns, of which
only one named ``proof`` is replaced.
A null part is a part of its own and comes first. Rows without an id or a leaf are not in
the tree and get a null proof. Rows that repeat an id of their part share its place, which
holds the smallest of their leaves; the others fail verification. An empty table has no root.
There is one subroot per part, and the parts are ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.texts import written
from canopy.plans.session import broadcast_if_small

SLOT_BITS = 8
_DIRECTORY_BITS = 10
# Proofs of whole blocks are broadcast up to this many rows, of under a kilobyte each.
_BROADCAST_BLOCKS = 50_000


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes before it, so that no two rows share an input."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def fold_proof(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of its proof."""

    def up(node: Column, s: Column) -> Column:
        other = F.coalesce(s["digest"], F.lit(""))
        return F.sha2(F.when(s["left"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(siblings, leaf, up)


def _ids_below(counts: DataFrame, highest: int) -> DataFrame:
    """part, at, and how many ids (n) the part has at smaller ``at``, which run from 0 to ``highest``."""
    above = F.shiftright("at", _DIRECTORY_BITS)
    earlier = Window.partitionBy("part", above).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    here = counts.select("part", "at", above.alias("above"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("below"))
    if highest >> _DIRECTORY_BITS == 0:
        return here.drop("above")
    totals = counts.groupBy("part", above.alias("at")).agg(F.sum("n").alias("n"))
    upper = _ids_below(totals, highest >> _DIRECTORY_BITS).withColumnsRenamed({"at": "above", "below": "base"})
    return here.join(upper, ["part", "above"]).select("part", "at", (F.col("below") + F.col("base")).alias("below"))


def with_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, the number of distinct ids of the same part below the row's id."""
    nth = F.col("id").bitwiseAND(63).cast("int")
    bit, above = (F.call_function("shiftleft", F.lit(v).cast("bigint"), nth) for v in (1, -1))
    leaves = leaves.withColumn("word", F.shiftright("id", 6))
    words = leaves.groupBy("part", "word").agg(F.bit_or(bit).alias("bits"))
    words = written(words, "id-bitmaps")
    lowest, highest = words.agg(F.min("word"), F.max("word")).first()
    if lowest is None:
        lowest = highest = 0
    counts = words.select("part", (F.col("word") - lowest).alias("at"), F.bit_count("bits").cast("bigint").alias("n"))
    below = _ids_below(counts, highest - lowest).select("part", (F.col("at") + lowest).alias("word"), "below")
    directory = words.join(below, ["part", "word"])
    found = leaves.join(directory.hint("shuffle_hash"), ["part", "word"])
    place = F.col("below") + F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(above)))
    return found.withColumn("place", place).drop("word", "bits", "below")


def _reduced(nodes: DataFrame) -> DataFrame:
    """part, place, digest, siblings (up to eight levels) and top, the node above them, for (part, place, digest, height)."""
    block = F.shiftright("place", SLOT_BITS).alias("block")
    slot = F.struct(F.col("place").bitwiseAND((1 << SLOT_BITS) - 1).cast("int").alias("slot"), "digest")
    blocks = nodes.groupBy("part", block).agg(F.array_sort(F.collect_list(slot)).alias("slots"), F.first("height").alias("height"))
    steps = F.filter(F.sequence(F.lit(0), F.lit(SLOT_BITS - 1)), lambda k: k < F.col("height"))

    def pair(level: Column, i: Column) -> Column:
        return F.sha2(F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256)

    def next_level(levels: Column) -> Column:
        last = F.element_at(levels, -1)
        pairs = F.sequence(F.lit(0), F.floor((F.size(last) + 1) / 2).cast("int") - 1)
        return F.concat(levels, F.array(F.transform(pairs, lambda i: pair(F.element_at(levels, -1), i))))

    levels = F.aggregate(steps, F.array(F.col("slots.digest")), lambda levels, _: next_level(levels))

    def proven(levels: Column) -> Column:
        def sibling(slot: Column, k: Column) -> Column:
            at = F.call_function("shiftright", slot, k)
            digest = F.get(F.get(levels, k), at.bitwiseXOR(F.lit(1)))
            return F.struct(digest.alias("digest"), (at.bitwiseAND(1) == 1).alias("left"))

        def of(s: Column) -> Column:
            siblings = F.transform(steps, lambda k: sibling(s["slot"], k))
            return F.struct(s["slot"].alias("slot"), s["digest"].alias("digest"), siblings.alias("siblings"), F.get(F.element_at(levels, -1), F.lit(0)).alias("top"))

        return F.transform("slots", of)

    # The one-element array keeps the levels from being computed once for every slot.
    leaves = F.flatten(F.transform(F.array(levels), proven))
    out = blocks.select("part", "block", "height", F.inline(leaves))
    place = F.shiftleft("block", SLOT_BITS) + F.col("slot")
    return out.select("part", place.alias("place"), "digest", "siblings", "top", "height")


def _tree(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Proofs in steps of eight levels, from the leaves up; a step's places are those of the step below without their slots."""
    steps = [written(_reduced(nodes), "tree-levels")]
    for left in range(height - SLOT_BITS, 0, -SLOT_BITS):
        first = steps[-1].where(F.col("place").bitwiseAND((1 << SLOT_BITS) - 1) == 0)
        up = first.select("part", F.shiftright("place", SLOT_BITS).alias("place"), F.col("top").alias("digest"), F.greatest(F.col("height") - SLOT_BITS, F.lit(0)).alias("height"))
        steps.append(written(_reduced(up), "tree-levels"))
    return steps


def _with_proof(rows: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """``rows`` (with part and place) with the siblings on their way to the top of ``steps``, and the top."""
    rows = rows.withColumn("siblings", F.array().cast("array<struct<digest:string,left:boolean>>")).withColumn("top", F.lit(None).cast("string"))
    for k, step in enumerate(steps):
        step = step.select("part", F.col("place").alias("at"), F.col("siblings").alias("more"), F.col("top").alias("higher"))
        step = broadcast_if_small(step, limit=_BROADCAST_BLOCKS) if k else step
        rows = rows.withColumn("at", F.shiftright("place", SLOT_BITS * k)).join(step, ["part", "at"], "left")
        rows = rows.withColumn("siblings", F.concat("siblings", "more")).withColumn("top", F.col("higher")).drop("at", "more", "higher")
    return rows


def _height(n: Column) -> Column:
    """Levels above ``n`` leaves."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def prove_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with ``proof``: place, siblings (digest and side, from the leaf to the root), subroot and root."""
    # Null becomes the empty string and comes first; the others keep their order by bytes.
    own = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))
    kept = F.struct(*[c for c in rows.columns if c != "proof"]).alias("row")
    leaves = written(rows.select(own.alias("part"), F.col("id").cast("bigint").alias("id"), F.col("leaf").alias("digest"), kept), "leaves")
    placed = written(with_places(leaves.where(F.col("id").isNotNull() & F.col("digest").isNotNull())), "placed-leaves")
    sizes = placed.groupBy("part").agg((F.max("place") + 1).alias("n"))
    sizes = written(sizes.withColumn("height", _height(F.col("n"))), "part-sizes")
    height, n_parts = sizes.agg(F.coalesce(F.max("height"), F.lit(0)), F.count("*")).first()
    nodes = placed.groupBy("part", "place").agg(F.min("digest").alias("digest")).join(broadcast_if_small(sizes.select("part", "height"), n_parts), "part")
    steps = _tree(nodes, height)

    subroots = steps[-1].where(F.col("place") == 0).select("part", F.col("top").alias("digest"))
    ranked = subroots.select(F.lit("").alias("part"), (F.row_number().over(Window.orderBy("part")) - 1).cast("bigint").alias("place"), "digest", F.col("part").alias("of"))
    upper_height = max(n_parts - 1, 0).bit_length()
    ranked = ranked.withColumn("height", F.lit(upper_height))
    upper = _with_proof(ranked.select("part", "place", "of"), _tree(ranked.drop("of"), upper_height))
    upper = upper.select(F.col("of").alias("part"), F.col("siblings").alias("above"), F.col("top").alias("root"))

    proven = _with_proof(placed, steps).join(broadcast_if_small(upper, n_parts), "part")
    proof = F.struct("place", F.concat("siblings", "above").alias("siblings"), F.col("top").alias("subroot"), "root").alias("proof")
    left_out = leaves.where(F.col("id").isNull() | F.col("digest").isNull()).select("row.*")
    return proven.select("row.*", proof).unionByName(left_out, allowMissingColumns=True)


def verify_rows(rows: DataFrame) -> DataFrame:
    """Checks rows against the manifest of their earlier leaves, where ``now`` is a row's leaf as computed today.

    Returns id, leaf, subroot, root, proof_sha256 (a digest of the proof's siblings), folded_root (where ``now``
    leads with the proof) and verified. Rows without a proof are not verified.
    """
    proven = prove_rows(rows)
    siblings = F.col("proof.siblings")
    folded = fold_proof(F.col("now"), siblings)
    digest = F.sha2(F.array_join(siblings["digest"], ""), 256)
    out = proven.select("id", "leaf", "proof.subroot", "proof.root", digest.alias("proof_sha256"), folded.alias("folded_root"))
    return out.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
