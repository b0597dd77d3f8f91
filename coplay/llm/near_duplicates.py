"""Near-duplicate detection by banded min-max hashing, with every edge verified on full shingle sets.

No step enumerates all pairs in a bucket:

1. Documents with identical shingle sets are linked directly, and one is used as their representative.
2. Documents that share a band, directly or transitively, form a candidate *group*.
3. A group is hashed into *blocks* of bounded size. A task compares the sets in one or two blocks,
   called a *tile*, and returns at most one edge per document. Most groups fit in a single block.
4. An oversized group is caused by a common passage or by many near duplicates. Its documents are
   regrouped by their rarest shingles (prefix filtering), which splits up the first kind without losing
   edges. For the second kind, comparing adjacent blocks connects most documents, and only the rest
   are compared against every block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.llm.columns import broadcast_if_small, unpack_rows, pack_row
from coplay.llm.components import EDGE_SCHEMA, connected_components
from coplay.llm.shingles import SKETCH_SCHEMA, SimilarityConfig
from coplay.llm.words import select_texts_for_udf
from coplay.operators.relational import append, keep_first, lookup_join
from coplay.sources.storage import materialize, materialize_result

DOCUMENTS_PER_FILE = 100_000
BLOCK_DOCUMENTS = 512
# A shingle set larger than this counts as multiple documents when sizing blocks.
SHINGLES_PER_DOCUMENT = 1024
DOCUMENT_WEIGHT_SQL = f"ceil(n_shingles / {SHINGLES_PER_DOCUMENT})"


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept.
    A text that is null or has no words matches nothing. Neither does a row with a null id, which is kept
    with a null component. Rows that share an id are versions of one document and share its edges.
    Other columns are not read, and an empty table gives an empty result. ``block_documents``
    bounds a task's memory.
    """
    texts = select_texts_for_udf(docs)

    def label_components() -> DataFrame:
        sketches = materialize(
            texts.mapInArrow(similarity.sketch, SKETCH_SCHEMA), "sketches"
        )
        finder = _DuplicatePairFinder(
            similarity,
            block_documents,
            n_files=sketches.count() // DOCUMENTS_PER_FILE + 1,
        )
        edges = finder.links(
            texts, sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        )
        labelled = _with_component_id(
            sketches.select("doc_id", "n_shingles"), connected_components(edges)
        )
        return labelled.withColumn("kept", F.expr("doc_id <=> component_id"))

    return materialize_result(docs.sparkSession, label_components, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per component, with all its columns unchanged.

    If several rows share the kept id, the one whose text sorts last is kept. Rows with a null id are kept.
    """
    labels = near_duplicate_components(docs, similarity).filter("doc_id IS NOT NULL")
    duplicates = (
        labels.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    affected_ids = broadcast_if_small(materialize(duplicates, "duplicates"))
    rows = docs.select(F.col("doc_id").cast("long"), pack_row(docs))
    deduplicated = lookup_join(rows, affected_ids, ["doc_id"], "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if not repeated_ids.isEmpty():
        versions = lookup_join(rows, repeated_ids, ["doc_id"], "left_semi")
        deduplicated = append(
            deduplicated, keep_first(versions, ["doc_id"], [F.desc("row.text")])
        )
    return unpack_rows(deduplicated)


@dataclass(frozen=True)
class _DuplicatePairFinder:
    """Finds verified duplicate pairs from sketches. Narrow intermediate tables are written as ``n_files`` files."""

    likeness: SimilarityConfig
    block_documents: int
    n_files: int

    def links(self, texts: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return enough edges to connect every pair of similar documents."""
        with_roots = lookup_join(
            sketches, self._shared(sketches, "fingerprint"), ["fingerprint"], "left"
        )
        is_exact_duplicate = F.expr("coalesce(root, doc_id) < doc_id")
        candidates = lookup_join(
            texts,
            self._groups(with_roots.filter(~is_exact_duplicate), "buckets"),
            ["doc_id"],
        )
        sets = candidates.mapInArrow(
            self.likeness.full_sets, "doc_id long, group long, shingles array<long>"
        )
        sets = materialize(
            sets.withColumn("n_shingles", F.size("shingles")).filter("n_shingles > 0"),
            "sets",
        )
        return append(
            with_roots.filter(is_exact_duplicate).select("doc_id", "root"),
            self._confirmed(sets),
        )

    def _confirmed(self, sets: DataFrame) -> DataFrame:
        oversized = self._crowded(sets)
        if oversized.isEmpty():
            return self._compare(sets, "array(0)")
        regrouped = self._regrouped(
            lookup_join(sets, oversized, ["group"], "left_semi")
        )
        still_oversized = self._crowded(regrouped)
        regrouped = lookup_join(regrouped, still_oversized, ["group"], "left")
        grouped = append(
            lookup_join(sets, oversized, ["group"], "left_anti"), regrouped
        )
        ring_tiles_sql = "array_distinct(transform(array(0L, 1L), next -> pmod(hash(doc_id) + next, n_blocks)))"
        edges = self._compare(grouped.fillna({"n_blocks": 1}), ring_tiles_sql)
        # In a ring of up to three blocks, every pair is adjacent and has already been compared.
        if still_oversized.filter("n_blocks > 3").isEmpty():
            return edges
        roots = connected_components(edges)
        return append(
            roots,
            self._remaining(
                _with_component_id(regrouped.filter("n_blocks > 3"), roots)
            ),
        )

    def _regrouped(self, sets: DataFrame) -> DataFrame:
        """Regroup sets by their rarest shingles (prefix filtering), dropping those that cannot match.

        With shingles ranked by rarity, two sets of similarity t overlap within the first
        n - ceil(t n) + 1 of each (Chaudhuri et al., 2006). The smaller of the two shares at least
        2t / (1 + t) of its shingles; a set that cannot is flagged ``needs_smaller``.
        """
        percent = self.likeness.percent
        version_keys = ["doc_id", "n_shingles", "version"]
        sets = sets.drop("group").withColumn("version", F.hash("shingles"))
        exploded = sets.select(*version_keys, F.explode("shingles").alias("key"))
        shared_shingles = self._lookup(
            exploded.groupBy("key").count().filter("count > 1"), "shared-shingles"
        )
        prefixes = (
            lookup_join(exploded, shared_shingles, ["key"])
            .groupBy(*version_keys)
            .agg(
                *alias_columns(
                    keys="array_distinct(sort_array(collect_list(struct(count, key))).key)"
                )
            )
            .filter(f"100L * size(keys) >= {percent}L * n_shingles")
            .selectExpr(
                *version_keys,
                f"slice(keys, 1, size(keys) - ({percent}L * n_shingles + 99) DIV 100 + 1) AS rarest",
                f"{100 + percent}L * size(keys) < {2 * percent}L * n_shingles AS needs_smaller",
            )
        )
        prefixes = materialize(prefixes.repartition(self.n_files), "rarest-shingles")
        flagged = lookup_join(
            sets, broadcast_if_small(prefixes.drop("rarest")), version_keys
        ).drop("version")
        return materialize(
            lookup_join(flagged, self._groups(prefixes, "rarest"), ["doc_id"]),
            "regrouped",
        )

    def _remaining(self, sets: DataFrame) -> DataFrame:
        """Compare all pairs of blocks that could still produce a new edge.

        A group's blocks are arranged by category (the ``party`` column): its largest component, the sets
        that can only match a smaller set, and the rest. No new edges exist within either of the first two.
        """
        sizes = sets.groupBy("group", "component_id").count()
        largest = sizes.groupBy("group").agg(
            *alias_columns(largest="max(struct(count, component_id)).component_id")
        )
        category = F.expr(
            "CASE WHEN component_id = largest THEN 0 WHEN needs_smaller THEN 1 ELSE 2 END"
        )
        sets = lookup_join(
            sets, self._lookup(largest, "largest-components"), ["group"]
        ).withColumn("party", category)

        block_counts = [
            f"ceil(sum(if(party = {i}, {DOCUMENT_WEIGHT_SQL}, 0)) / {self.block_documents})"
            for i in range(3)
        ]
        starts_sql = ", ".join(" + ".join(["0L", *block_counts[:i]]) for i in range(4))
        layout = self._lookup(
            sets.groupBy("group").agg(*alias_columns(starts=f"array({starts_sql})")),
            "block-layout",
        )
        block = F.expr(
            "starts[party] + pmod(hash(doc_id), starts[party + 1] - starts[party])"
        )
        tiles_sql = """transform(
            filter(
                sequence(0L, starts[3] - 1),
                other -> party = 2 OR other < starts[party] OR other >= starts[party + 1]),
            other -> least(block, other) * starts[3] + greatest(block, other))"""
        return self._compare(
            lookup_join(sets, layout, ["group"]).withColumn("block", block), tiles_sql
        )

    def _compare(self, sets: DataFrame, tiles_sql: str) -> DataFrame:
        verify_tile = self.likeness.confirm
        tiled = sets.selectExpr(
            "group", f"explode({tiles_sql}) AS tile", "doc_id", "shingles"
        )
        return tiled.groupBy("group", "tile").applyInArrow(
            lambda tile: verify_tile(tile), EDGE_SCHEMA
        )

    def _crowded(self, sets: DataFrame) -> DataFrame:
        block_counts = sets.groupBy("group").agg(
            *alias_columns(
                n_blocks=f"ceil(sum({DOCUMENT_WEIGHT_SQL}) / {self.block_documents})"
            )
        )
        return self._lookup(block_counts.filter("n_blocks > 1"), "crowded-groups")

    def _groups(self, df: DataFrame, keys_col: str) -> DataFrame:
        """Return ``(doc_id, group)`` for the documents that share a key in ``keys_col`` with another."""

        def compute_groups() -> DataFrame:
            keyed = df.select("doc_id", F.explode(keys_col).alias("key"))
            roots = connected_components(
                lookup_join(keyed, self._shared(keyed, "key"), ["key"])
            )
            members = roots.selectExpr(
                "explode(array(doc_id, root)) AS doc_id", "root AS group"
            )
            return members.distinct().repartition(self.n_files)

        return broadcast_if_small(
            materialize_result(df.sparkSession, compute_groups, "groups")
        )

    def _shared(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the ``key_col`` values shared by multiple documents, with the smallest id as ``root``."""
        id_bounds = df.groupBy(key_col).agg(
            *alias_columns(root="min(doc_id)", last="max(doc_id)")
        )
        return self._lookup(id_bounds.filter("root < last").drop("last"), "shared-keys")

    def _lookup(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a lookup table, repartitioned to avoid small files as few rows pass the upstream filters."""
        return broadcast_if_small(materialize(df.repartition(self.n_files), label))


def _with_component_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = lookup_join(df, broadcast_if_small(roots), ["doc_id"], "left")
    return with_roots.withColumn("component_id", F.coalesce("root", "doc_id")).drop(
        "root"
    )
