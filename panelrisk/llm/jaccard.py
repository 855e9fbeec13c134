"""Exact Jaccard self-join on word shingles, by the grouped prefix join (Bouros, Ge and Mamoulis, 2012).

Two similar sets must have one of their first few shingles in common. Sets of equal size and prefix pass all filters
alike, so they are filtered as one group, and only then expanded into members and verified.

Clusters need no link between sets that are connected already. So each set is first verified against a few likely
centres. The join then pairs only sets of different components, and a large family of near copies costs linear work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.columns import select_id_and_text, row_key
from panelrisk.llm.components import connected_components
from panelrisk.llm.row_filters import select_one_row_per_key, drop_rows_by_key
from panelrisk.llm.shingles import build_shingle_sets
from panelrisk.operators.selection import join_skewed_lookup
from panelrisk.sources import storage
from panelrisk.sources.scratch import ScratchDirectory


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts link if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are the runs between ASCII white space, with A to Z in lower case. A text of fewer words is one shingle. A
    text that is null or has no word has the empty set, and links with nothing, not even its copies.
    """

    percent: int = 80
    width: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError(
                "percent must lie from 1 to 100, and width must be positive"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: Column) -> Column:
        """How much a set has in common with any set that it links to."""
        return F.ceil(self.percent * size / 100)


def cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, or its own.

    Rows link by their texts alone, whatever their ids. ``component_id`` is null only if all these ids are null.
    """
    clustered = _with_component_min(
        select_id_and_text(docs), F.col("doc_id"), similarity
    )
    return clustered.withColumnRenamed("smallest", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One row of each component, with all its columns: that with the smallest id, where null counts as largest.

    Of rows with the same id and text, one stays, even if the text is empty.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    ranked = _with_component_min(
        select_id_and_text(docs, row_key().alias("key")), order, similarity
    )
    stays = F.col("key") == F.col("smallest.key")
    repeated = (
        ranked.filter(stays)
        .groupBy("key")
        .count()
        .filter(F.col("count") > 1)
        .select("key")
    )
    unique = drop_rows_by_key(docs, ranked.filter(~stays).select("key").union(repeated))
    # Only rows that repeat have to be sorted to choose one, and a corpus without any is not read again for them.
    return (
        unique
        if repeated.isEmpty()
        else unique.union(select_one_row_per_key(docs, repeated))
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """All links between distinct texts, each named by its smallest id, and each row's ``doc_id`` with that ``text_id``.

    A link has ``text_id``, the larger ``other_id`` and their ``jaccard``. A family of n near copies has about n * n / 2
    of them; ``cluster_documents`` never forms these.
    """
    with ScratchDirectory(docs.sparkSession, "similar-pairs") as scratch:
        members, sets = build_shingle_sets(
            select_id_and_text(docs), similarity.width, similarity.percent, scratch
        )
        join = _GroupedJoin(sets, similarity, scratch)
        links = join.verified(
            join.candidates(join.membership.withColumn("component", F.col("set_id")))
        )
        names = members.groupBy("set_id").agg(F.min("doc_id").alias("text_id"))
        named = links.join(names.toDF("a", "first"), "a").join(
            names.toDF("b", "second"), "b"
        )
        pairs = named.select(
            F.least("first", "second").alias("text_id"),
            F.greatest("first", "second").alias("other_id"),
            "jaccard",
        )
        return storage.checkpoint(pairs), storage.checkpoint(
            join_skewed_lookup(members, names, ["set_id"]).drop("set_id")
        )


def _with_component_min(
    texts: DataFrame, value: Column, similarity: SimilarityConfig
) -> DataFrame:
    """The rows of ``texts`` with ``n_shingles`` for their text, and the ``smallest`` value of their component."""
    with ScratchDirectory(texts.sparkSession, "near-duplicates") as scratch:
        members, sets = build_shingle_sets(
            texts, similarity.width, similarity.percent, scratch
        )
        roots = _GroupedJoin(sets, similarity, scratch).components()
        rows = scratch.store(
            join_skewed_lookup(
                members,
                _assign_components(sets.select("set_id", "size"), roots),
                ["set_id"],
            )
        )
        rows = join_skewed_lookup(
            rows,
            rows.groupBy("component").agg(F.min(value).alias("smallest")),
            ["component"],
        )
        smallest = (
            F.when(F.col("size") > 0, F.col("smallest"))
            .otherwise(value)
            .alias("smallest")
        )
        return storage.checkpoint(
            rows.select(
                *texts.drop("text").columns, F.col("size").alias("n_shingles"), smallest
            )
        )


def _assign_components(sets: DataFrame, roots: DataFrame) -> DataFrame:
    rooted = sets.join(roots.toDF("set_id", "root"), "set_id", "left")
    return rooted.withColumn("component", F.coalesce("root", "set_id")).drop("root")


class _GroupedJoin:
    """The sets that could have a partner, in groups that are named by their ``leader``, the smallest ``set_id``."""

    def __init__(
        self, sets: DataFrame, similarity: SimilarityConfig, scratch: ScratchDirectory
    ) -> None:
        self.similarity = similarity
        self.scratch = scratch
        self.sets = sets.filter(F.size("shared") > 0)
        prefix = F.slice(
            "shared",
            1,
            (F.size("shared") - similarity.least_overlap(F.col("size")) + 1).cast(
                "int"
            ),
        )
        prefixed = self.sets.select("set_id", "size", prefix.alias("prefix"))
        self.groups = scratch.store(
            prefixed.groupBy("size", "prefix").agg(F.min("set_id").alias("leader"))
        )
        self.membership = scratch.store(
            join_skewed_lookup(prefixed, self.groups, ["size", "prefix"]).select(
                "set_id", "leader"
            )
        )

    def components(self) -> DataFrame:
        """Each linked set as ``node``, with its component's ``root``."""
        rough = connected_components(self.verified(self.spokes()), self.scratch)
        bridges = self.verified(
            self.candidates(
                self.scratch.store(_assign_components(self.membership, rough))
            )
        )
        return connected_components(bridges.select("a", "b").union(rough), self.scratch)

    def spokes(self) -> DataFrame:
        """Pairs of each set with its leader, and with the leaders that have one of its prefix shingles earliest."""
        postings = self._postings(self.groups)
        centre = F.struct(
            (F.col("size") - F.col("rest")).alias("position"), "leader", "size", "rest"
        )
        centres = (
            postings.filter(self._is_indexed())
            .groupBy("shingle")
            .agg(F.min(centre).alias("other"))
        )
        near = join_skewed_lookup(postings, centres, ["shingle"], "inner").filter(
            self._may_link()
        )
        targets = near.select(
            "leader", F.col("other.leader").alias("target")
        ).distinct()
        pairs = (
            join_skewed_lookup(self.membership, targets, ["leader"], "inner")
            .select("set_id", "target")
            .union(self.membership)
        )
        return _distinct_pairs(pairs, "set_id", "target")

    def candidates(self, members: DataFrame) -> DataFrame:
        """All pairs of ``members`` of different components that pass the prefix, size and position filters.

        Postings first meet one summary per shingle and component, so pairs within a component are never visited.
        """
        postings = self._postings(
            members.select("leader", "component").distinct().join(self.groups, "leader")
        )
        indexed = postings.filter(self._is_indexed()).withColumnRenamed(
            "component", "other_component"
        )
        best_case = F.struct(F.min("size").alias("size"), F.max("rest").alias("rest"))
        summaries = indexed.groupBy("shingle", "other_component").agg(
            best_case.alias("other")
        )
        entries = indexed.select(
            "shingle",
            "other_component",
            F.struct("leader", "size", "rest").alias("other"),
        )

        passes = self._may_link() & (F.col("other.size") <= F.col("size"))
        group_pairs = (
            postings.join(summaries, "shingle")
            .filter((F.col("component") != F.col("other_component")) & passes)
            .drop("other")
            .join(entries, ["shingle", "other_component"])
            .filter(passes)
            .select(
                "leader",
                "component",
                F.col("other.leader").alias("other_leader"),
                "other_component",
            )
            .distinct()
        )
        others = members.select(
            *(F.col(name).alias(f"other_{name}") for name in members.columns)
        )
        pairs = group_pairs.join(members, ["leader", "component"]).join(
            others, ["other_leader", "other_component"]
        )
        return _distinct_pairs(pairs, "set_id", "other_set_id")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a`` and ``b`` that link, with their ``jaccard``."""
        for side in "ab":
            pairs = pairs.join(
                self.sets.toDF(side, f"size_{side}", f"shared_{side}"), side
            )
        # As a generator's output, the intersection is computed once instead of in the filter and again after it.
        overlap = F.explode(
            F.array(F.size(F.array_intersect("shared_a", "shared_b")).cast("long"))
        )
        common = F.col("common")
        size_a = F.col("size_a")
        size_b = F.col("size_b")
        return (
            pairs.withColumn("common", overlap)
            .filter(self.similarity.is_reached(common, size_a, size_b))
            .select("a", "b", (common / (size_a + size_b - common)).alias("jaccard"))
        )

    def _postings(self, groups: DataFrame) -> DataFrame:
        """One row per prefix ``shingle``; ``rest`` counts the shingles of the set from this one on."""
        exploded = groups.select(
            "*", F.posexplode(F.reverse("prefix")).alias("from_end", "shingle")
        )
        rest = self.similarity.least_overlap(F.col("size")) + F.col("from_end")
        return exploded.withColumn("rest", rest).drop("prefix", "from_end")

    def _is_indexed(self) -> Column:
        """The smaller set of a pair must match within a shorter prefix: that for a partner of its own size."""
        return self.similarity.is_reached(F.col("rest"), F.col("size"), F.col("size"))

    def _may_link(self) -> Column:
        """At their first common shingle, two sets can share no more than the shorter rest."""
        return self.similarity.is_reached(
            F.least("rest", "other.rest"), F.col("size"), F.col("other.size")
        )


def _distinct_pairs(pairs: DataFrame, one: str, other: str) -> DataFrame:
    ordered = pairs.select(
        F.greatest(one, other).alias("a"), F.least(one, other).alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()
