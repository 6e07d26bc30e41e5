"""From raw documents to token ids: filter by quality, drop exact and near copies, mix the sources, and tokenize.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve the input schema. See each stage's docstring for how it handles nulls, empty text and duplicate rows. Empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tieout.llm import queries
from tieout.llm.exact_dedup import drop_exact_duplicates
from tieout.llm.mixing import mix_sources
from tieout.llm.quality import drop_low_quality
from tieout.llm.sentence_pieces import encode
from tieout.llm.simhash import drop_near_duplicates
from tieout.llm.text import ascii_lower
from tieout.plans.scratch import materialize
from tieout.session import session_builder


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is treated as empty."""
    return drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, ascii_lower, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near duplicates, keeping the smallest id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their weights. Each document appears up to three times with the same id."""
    return mix_sources(docs, queries.source_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token digests and `ids` for every row, including duplicates. Empty text encodes to EOS only."""
    encoded = encode(docs, queries.piece_model(), add_eos=True, decoded_col="decoded")
    return encoded.select("doc_id", *queries.token_digests(), "ids")


STAGES = [
    ("quality_classifier", quality_filter),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate output as Parquet in the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(spark, queries.table(spark, sf_dir, "documents"), sf_dir)
    for _, stage in remaining_stages:
        docs = stage(spark, materialize(docs), sf_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line or `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.corpus).write.parquet(
        args.result
    )


if __name__ == "__main__":
    main()
