"""Allow or block web pages by their address: hand-written rules first, a trained model for the rest.

The model is a logistic regression on hashed character n-grams of host and path, fitted on a small
table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.repeated_lines import lower_ascii

FEATURES = 1 << 14
GRAM_SIZES = (3, 4, 5)


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path, both empty for null or an address without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    return lower_ascii(host), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def rule_verdicts(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, as text) and ``rule_verdict`` to ``url``s."""
    host, path = host_and_path(F.col("url"))
    out = urls.withColumns({"host": host, "path": path})
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    best = F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule string, verdict string>")
    return out.withColumn("best", best).select("*", "best.rule", F.col("best.verdict").alias("rule_verdict")).drop("best")


def _pieces(text: Column, size: int, sign: str) -> Column:
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
    pieces = F.transform(starts, lambda i: F.concat(F.lit(sign), F.substring(text, i, F.lit(size))))
    return F.coalesce(pieces, F.array().cast("array<string>"))


def _grams(urls: DataFrame) -> DataFrame:
    """Add the hashed n-grams of host and path; their edges are marked, and the two never mix."""
    whole = {part: F.concat(F.lit("^"), F.col(part), F.lit("$")) for part in ("host", "path")}
    lists = [_pieces(text, size, part[0]) for part, text in whole.items() for size in GRAM_SIZES]
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(urls.withColumn("grams", F.concat(*lists))).drop("grams")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = (), max_labelled: int = 20_000) -> DataFrame:
    """Give every page's address a verdict, ``allow`` or ``block``.

    ``pages`` needs ``page_id`` and ``url``; ``labelled`` needs ``url`` and ``verdict``. Other columns are ignored. The model
    learns from at most ``max_labelled`` labelled addresses, chosen by hash; with only one kind of label it
    gives that one, and without any it allows. Returns for each row ``page_id``, ``host``, ``path``, ``rule`` (null where
    none fits) and ``verdict``: the rule's, else the model's. Null addresses have empty parts and are judged, too.
    """
    known = labelled.select(F.col("url").cast("string"), F.col("verdict").cast("string")).filter("verdict in ('allow', 'block')")
    known = known.distinct().orderBy(F.xxhash64("url", "verdict"), "url", "verdict").limit(max_labelled)
    host, path = host_and_path(F.col("url"))
    known = _grams(known.withColumns({"host": host, "path": path, "label": (F.col("verdict") == "block").cast("double")})).select("label", "features").cache()
    judged = rule_verdicts(pages.select("page_id", F.col("url").cast("string").alias("url")), rules)
    found = sorted(r[0] for r in known.select("label").distinct().collect())
    if len(found) < 2:
        model = judged.withColumn("model_verdict", F.lit("block" if found == [1.0] else "allow"))
    else:
        fitted = LogisticRegression(regParam=0.01, maxIter=50, standardization=False).fit(known)
        block = vector_to_array("probability")[1] >= 0.5
        model = fitted.transform(_grams(judged)).withColumn("model_verdict", F.when(block, "block").otherwise("allow"))
    known.unpersist()
    return model.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "model_verdict").alias("verdict"))
