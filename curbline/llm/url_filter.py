"""Rule-based URL filtering that falls back to logistic regression on hashed character n-grams.

Rules and weights are embedded in the query plan, so classification is a single projection of
built-in Spark functions.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from curbline.llm.corpus import ascii_lower, text_or_empty
from curbline.schemas import require_columns
from curbline.workspace import materialize

GRAM_LENGTHS = (3, 4, 5)
N_BUCKETS = 2**15
MAX_EXAMPLES = 100_000
THRESHOLD = 0.5

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")
        # Hosts are compared after ASCII-only lowercasing, which is what bytes.lower() does.
        object.__setattr__(self, "host", self.host.encode().lower().decode())

    @property
    def name(self) -> str:
        """The concatenated host and path, such as ``example.org/docs/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression parameters: one weight per n-gram bucket, and the intercept."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, buckets: Column) -> Column:
        """Return the probability that a URL with these distinct buckets should be blocked."""
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")
        initial = struct(lit(0.0).alias("total"), lit(0).alias("n"))

        def add_weight(acc: Column, bucket: Column) -> Column:
            total = acc["total"] + get(weights, bucket)
            return struct(total.alias("total"), (acc["n"] + 1).alias("n"))

        def normalize(acc: Column) -> Column:
            return acc["total"] / sqrt(greatest(acc["n"], lit(1)))

        return 1 / (
            1
            + exp(-self.intercept - aggregate(buckets, initial, add_weight, normalize))
        )


def parse_urls(df: DataFrame) -> DataFrame:
    """Add the ASCII-lowercased ``host``, and the ``path`` without query string or fragment.

    Both are empty if ``url`` is null or does not contain ``://``.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return df.withColumns({"host": ascii_lower(host), "path": path})


def _buckets() -> Column:
    """Return the distinct n-gram hash buckets of ``host`` and ``path``, hashed separately."""

    def hash_ngrams(part: str, length: int) -> Column:
        padded = concat(lit("^"), lower(part), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(part), ngram), lit(N_BUCKETS))
        )

    bucket_arrays = [
        hash_ngrams(part, length)
        for part in ("host", "path")
        for length in GRAM_LENGTHS
    ]
    return array_distinct(concat(*bucket_arrays))


def fit_url_model(labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> UrlModel:
    """Fit a model on up to ``max_examples`` rows of ``url`` and ``blocked``, sampled by hash.

    Duplicates and rows with nulls are dropped. Single-class input produces a constant model, and
    empty input produces a model that allows everything.
    """
    require_columns(labelled_df, "url", "blocked")
    url_labels = labelled_df.select(
        "url", col("blocked").cast("boolean").cast("double").alias("label")
    )
    sample = (
        url_labels.dropna()
        .distinct()
        .orderBy(xxhash64("url", "label"))
        .limit(max_examples)
    )
    buckets = _buckets().cast("array<string>").alias("buckets")
    examples = materialize(parse_urls(sample).select("label", buckets))
    positive_rate, n_buckets = examples.agg(
        avg("label"), F.sum(size("buckets"))
    ).first()
    weights = [0.0] * N_BUCKETS
    if not n_buckets or positive_rate in (0, 1):
        return UrlModel(weights, 10.0 if positive_rate == 1 else -10.0)

    vectorizer = CountVectorizer(inputCol="buckets", outputCol="counts").fit(examples)
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    regression = LogisticRegression(
        regParam=1e-4, standardization=False, maxIter=40, tol=1e-4
    )
    model = regression.fit(normalizer.transform(vectorizer.transform(examples)))
    for bucket, weight in zip(
        vectorizer.vocabulary, model.coefficients.toArray().tolist()
    ):
        weights[int(bucket)] = weight
    return UrlModel(weights, model.intercept)


def _longest_matching_rule(rules: Iterable[UrlRule]) -> Column:
    """Return the longest matching rule as a struct. Block rules take precedence on ties."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rules_json = json.dumps([vars(rule) | {"name": rule.name} for rule in ranked])
    schema = "array<struct<name: string, verdict: string, host: string, path: string>>"

    def matches_url(rule: Column) -> Column:
        is_subdomain = col("host").endswith(concat(lit("."), rule["host"]))
        return ((col("host") == rule["host"]) | is_subdomain) & col("path").startswith(
            rule["path"]
        )

    return get(F.filter(from_json(lit(rules_json), schema), matches_url), 0)


def judge_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Classify each row's ``url``, adding a ``verdict`` of allow or block.

    The longest match in ``rules``, which should be a short list, sets the verdict and is recorded
    in ``rule``. If no rule matches, the URL is blocked when its model ``score`` is at least
    ``threshold``. ``host`` and ``path`` are added by ``parse_urls``.

    A null or malformed URL has no n-grams, so its score depends only on the intercept. URLs are
    never truncated, and identical URLs get the same verdict. Existing columns with the five output
    names are overwritten, and empty input produces empty output.
    """
    require_columns(df, "url")
    scored = parse_urls(df).withColumns(
        {
            "rule": _longest_matching_rule(rules),
            "score": model.block_probability(_buckets()),
        }
    )
    model_verdict = when(col("score") >= threshold, "block").otherwise("allow")
    return scored.withColumns(
        {"rule": col("rule.name"), "verdict": coalesce("rule.verdict", model_verdict)}
    )
