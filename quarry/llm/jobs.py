"""Training-data jobs: each takes a session and a table folder and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm import (disclosure, embedding_dedup, licenses, mixing, neighbours, quality, ranked_search, secrets, segment,
                        simhash, urls, vector_codes)
from quarry.session import leaves_result_only, read_table

# The corpus tree is domain, language, source; weights hold among siblings.
REFERENCE_SOURCES = ("src15", "src16", "src17", "src18", "src19")
MIX_WEIGHTS = {("web",): 3.0, ("reference",): 1.0,
               ("web", "en"): 5.0, ("web", "de"): 2.0, ("web", "fr"): 2.0, ("web", "es"): 2.0}
MIX_SHARE = 0.8

GOOD_FROM = 0.3

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def mix_levels() -> dict[str, Column]:
    """Domain, language and source of a document."""
    domain = F.when(F.col("source").isin(*REFERENCE_SOURCES), "reference").otherwise("web")
    return {"domain": domain, "language": F.col("lang"), "origin": F.col("source")}


def piece_model() -> bytes:
    """The SentencePiece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return segment.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def held_out() -> Column:
    """Documents whose labels are never learnt from: one in five, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.CompressionModel:
    return quality.train(docs, labels, ~held_out())


@leaves_result_only
def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal vectors with the same label."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document, counted by kind, with their places."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.col("known_sha256").alias("base_sha256"), F.col("listing").alias("spans"),
                        count("random").alias("n_random"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    every = F.array_sort(F.array_distinct(F.concat("phrase_labels", F.transform("finds", lambda f: f["label"]))))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join(every, ",").alias("labels"), "score")


@leaves_result_only
def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen for training so that their tokens meet the weights, up to four epochs."""
    return mixing.mix(read_table(spark, folder, "documents"), mix_levels(), MIX_WEIGHTS, MIX_SHARE, max_epochs=4)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether its label was held out."""
    docs = read_table(spark, folder, "documents")
    scores = quality.score_texts(docs, quality_model(docs, read_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Three different SentencePiece segmentations of every document, and the digest of the text each decodes to."""
    return segment.sample_segmentations(read_table(spark, folder, "documents"), piece_model(), k=3,
                                        digest_col="decoded_sha256")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and the groups of documents within two bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document, counted by kind, with its places."""
    found = disclosure.find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                                        ",")
    known = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, disclosure.KINDS[:-1]), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count("term"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes for all vectors, with their errors and a digest of the codebooks."""
    codes, books = vector_codes.encode_vectors(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))
