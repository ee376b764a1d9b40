"""Training-data jobs: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from nightload.llm.common import id_remainder
from nightload.llm.compression import screen_texts
from nightload.llm.exact_dedup import exact_copies
from nightload.llm.language import identify_languages
from nightload.llm.licenses import scan_licenses
from nightload.llm.mixing import evened_weights, fit_rates, learn_domains, target_tokens
from nightload.llm.packing import pack, token_pieces
from nightload.llm.pseudonyms import pseudonymise
from nightload.llm.quality import learn_quality, score_quality
from nightload.llm.simhash import near_copies
from nightload.llm.vectors import similar_vectors
from nightload.session import checkpointed
from nightload.sources.tables import read_table


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many copies there are."""
    return exact_copies(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


EXACT_COPY_GROUPS_SQL = """
with t as (select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as norm
           from documents)
select doc_id, max(doc_id) over w as keep_id, count(*) over w as group_size,
       doc_id = max(doc_id) over w as kept, sha256(norm) as text_sha256
from t window w as (partition by norm)
"""


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return near_copies(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), shingle_words=4, max_distance=4)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = id_remainder("doc_id", 4) == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"])
    held_out = id_remainder("doc_id", 5) == 0
    scored = score_quality(docs, learn_quality(docs, labels.where(~held_out)))
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should be read so that the languages reach evened token shares.

    The domains are the languages; a document's membership is what its text suggests, whatever
    its own label says. Columns: doc_id, tokens, posteriors (in the order of ``domains``), rate.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    classifier = learn_domains(docs, "doc_id", "text", "lang")
    members = checkpointed(docs.select("doc_id", classifier.read(F.col("text")).alias("m")).select("doc_id", "m.*"))
    weights = evened_weights(members, len(classifier.domains))
    rate = fit_rates(members, target_tokens(members, weights))
    return members.select("doc_id", "tokens", F.lit(classifier.domains).alias("domains"), "posteriors", rate.alias("rate"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096 tokens.

    ``tokenizer_dir`` holds word_bpe_49k.json; by default the folder in TOKENIZER_DIR.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, path).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, ["doc_id", "piece", "ids_crc32"], docs.count())


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements in every document, with the places of the three base phrases."""
    return scan_licenses(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same format.

    ``key`` decides the pseudonyms; by default the setting ``nightload.pseudonym.key`` of the session.
    Without either, every call draws a key of its own and forgets it, so that nobody can undo the
    pseudonyms, but those of two calls can't be linked.
    """
    key = key or spark.conf.get("nightload.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonymise(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), key)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding, how many others are nearly the same and which one stands for them."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))


def screened_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are neither too short, nor repetitive, nor noise, with the counts behind it."""
    return screen_texts(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
