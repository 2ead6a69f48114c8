"""Misspelled names and locations: pairs of names one edit apart, and one spelling per place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coffer.functions.text import composed
from coffer.operators.stage import stage


def name_variants(records: DataFrame, name: str = "name", owner: str = "vault_id") -> DataFrame:
    """Pairs of different names that one edit turns into each other: name_a, name_b, vaults_a, vaults_b.

    An edit adds, removes or replaces one character or swaps two neighbours. ``vaults_a`` and
    ``vaults_b`` count the distinct owners of each name, null left out. Null names are left out.

    Each name is filed under itself and under what is left of it without any one character.
    Names an edit apart meet there, so only names that nearly agree are ever compared; what
    each lacks, and where, tells whether one edit is enough.
    """
    names = records.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(F.count_distinct(owner).alias("vaults"))
    length = F.char_length("name")

    def without(place):
        before, after = F.substring("name", F.lit(1), place - 1), F.substr("name", place + 1)
        return F.struct(F.concat(before, after).alias("rest"), place.alias("place"), F.substring("name", place, F.lit(1)).alias("removed"))

    whole = F.array(F.struct(F.col("name").alias("rest"), F.lit(0).alias("place"), F.lit("").alias("removed")))
    shorter = F.when(length > 0, F.transform(F.sequence(F.lit(1), F.greatest(length, F.lit(1))), without)).otherwise(F.slice(whole, 1, 0))
    filed = stage(names.select("name", "vaults", F.explode(F.concat(whole, shorter)).alias("key")).select("name", "vaults", "key.*"), "shortened-names")
    a, b = filed.alias("a"), filed.alias("b")
    places = F.abs(F.col("a.place") - F.col("b.place"))
    added = (F.col("a.place") == 0) | (F.col("b.place") == 0)
    swapped = (places == 1) & (F.col("a.removed") == F.col("b.removed"))
    near = (F.col("a.rest") == F.col("b.rest")) & (F.col("a.name") < F.col("b.name")) & (added | (places == 0) | swapped)
    return a.join(b, near).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), F.col("a.vaults").alias("vaults_a"), F.col("b.vaults").alias("vaults_b")
    ).distinct()


def one_spelling(records: DataFrame, column: str = "location") -> DataFrame:
    """``records`` with one spelling per place in ``column``; what was there is kept as ``recorded_<column>``.

    Texts are the same place if they differ only in case, outer spaces and how accents are
    encoded. A place is spelled as most of its rows spell it, outer spaces aside; on a tie, by
    the smallest text. Null stays null. Only the distinct texts are compared.
    """
    spelled = records.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_recorded")).agg(F.count(F.lit(1)).alias("rows"))
    forms = stage(spelled.select("_recorded", "rows", composed("_recorded").alias("form")).select("_recorded", "rows", "form.*"), "spellings")
    counted = forms.groupBy("place", "plain").agg(F.sum("rows").alias("rows"))
    standard = counted.groupBy("place").agg(F.min(F.struct((-F.col("rows")).alias("fewest"), "plain")).alias("best"))
    names = stage(forms.join(standard, "place").select("_recorded", F.col("best.plain").alias("_standard")), "standard-spellings")
    return records.join(names, F.col(column) == F.col("_recorded"), "left").select(
        *[F.col("_standard").alias(column) if c == column else F.col(c) for c in records.columns], F.col(column).alias(f"recorded_{column}")
    )
