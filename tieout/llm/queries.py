"""Queries that apply the corpus operators to one corpus with its production settings. They double as usage examples.

Each query takes a Spark session and the directory containing the Parquet tables `documents`, `labels`,
`pages`, `embeddings` and `conversations`. Where a query can be expressed in plain SQL, `sql/<name>.sql` provides a
DuckDB reference implementation, and the tests compare the two.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tieout.llm.boosting import Forest
from tieout.llm.chat import rotate_perspectives
from tieout.llm.exact_dedup import find_exact_duplicates
from tieout.llm.mixing import mixing_plan
from tieout.llm.neighbours import nearest_neighbours
from tieout.llm.quality import fit_quality, score_quality
from tieout.llm.secret_scan import PATTERNS, find_secrets
from tieout.llm.sentence_pieces import (
    SentencePieceModel,
    encode,
    load_sentencepiece_model,
)
from tieout.llm.simhash import near_duplicates
from tieout.llm.text import ascii_lower
from tieout.llm.toxicity import fit_toxicity, score_toxicity
from tieout.llm.url_filter import UrlRule, apply_url_rules
from tieout.plans.running import running_totals, running_total
from tieout.plans.scratch import materialize
from tieout.sources.tables import FolderSource

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
PIECE_MODEL = "piece_bpe_32k.model"
N_NEIGHBOURS = 20
QUERY_STRIDE = 20
WEIGHT_CYCLE = 3
# (divisor, remainder): a label is held out when crc32(id) % divisor == remainder.
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each crawled page as allowed or blocked, and report the matching rule."""
    return apply_url_rules(table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text, to audit a tokenized corpus."""
    docs = table(spark, data_dir, "documents")
    model = piece_model(tokenizer_dir)
    return encode(docs, model, add_eos=True, decoded_col="decoded").select(
        "doc_id", *token_digests()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out of training."""
    scored = score_quality(
        table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out(*QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether its label was held out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_held_out(*TOXICITY_HOLDOUT)
    model = fit_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest one with the same text, ignoring ASCII case."""
    groups = find_exact_duplicates(
        table(spark, data_dir, "documents"), ascii_lower, keep="largest"
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of those that match a known pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training text per participant, with the spans on which the loss is computed."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the mix so that every source meets its target weight."""
    docs = table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = mixing_plan(docs, source_weights(docs))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return FolderSource(spark, data_dir).read(name)


def train_quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = table(spark, data_dir, "labels").filter(~_is_held_out(*QUALITY_HOLDOUT))
    return fit_quality(table(spark, data_dir, "documents"), labels)


def piece_model(tokenizer_dir: str | None = None) -> SentencePieceModel:
    """Load the corpus tokenizer from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return load_sentencepiece_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def token_digests() -> list[Column]:
    """Return columns for `n_tokens` and the SHA-256 of the space-separated decimal `ids` and of the `decoded` text."""
    return [
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign the cyclic weights 1, 2, 3, 1, ... to the sources of `docs` in code point order, nulls last."""
    ranked = running_totals(
        materialize(docs.select("source").distinct()),
        [],
        ["source"],
        {"rank": count("*")},
    )
    return ranked.select(
        "source", ((running_total("rank") - 1) % WEIGHT_CYCLE + 1).alias("weight")
    )


def _is_held_out(divisor: int, remainder: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % divisor).eqNullSafe(remainder)
