"""Reports that run each operator on a stored corpus, replacing large outputs with checksums.

``data_dir`` contains the ``documents``, ``embeddings`` and ``pages`` tables as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, expr, sha2, transform

from postflow.llm import bpe, chat
from postflow.llm.corpus import read_corpus, get_tokenizer_path
from postflow.llm.exact_copies import find_exact_duplicates
from postflow.llm.language import identify_languages, fit_language_profiles
from postflow.llm.main_text import extract_main_text
from postflow.llm.near_copies import JaccardJoin
from postflow.llm.packing import pack_documents
from postflow.llm.personal_data import PII_KINDS, find_personal_data
from postflow.llm.similar_vectors import link_similar_vectors
from postflow.llm.token_counts import count_tokens

CONTEXT_TOKENS = 2048


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's plain PII counts by kind, a digest of those spans, and all spans."""

    def serialize_spans(spans_col: str) -> Column:
        parts = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    pii_spans = find_personal_data(read_corpus(spark, data_dir))
    return pii_spans.withColumn("plain", expr("filter(spans, s -> s.plain)")).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(plain, s -> s.kind = '{k}'))) AS n_{k}")
            for k in PII_KINDS
        ),
        sha2(serialize_spans("plain"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained id and size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def similar_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's same-label matches and cluster at a cosine threshold of 0.93."""
    return link_similar_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.93
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, holding out 25% from training for evaluation."""
    documents = read_corpus(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(
        documents, fit_language_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    token_counts = count_tokens(read_corpus(spark, data_dir), tokenizer_path)
    return token_counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into context-length sequences and add a checksum of each piece's token ids."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(
        documents, tokenizer_path, CONTEXT_TOKENS, end_id=1
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    return build_packed_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    clusters = JaccardJoin(
        read_corpus(spark, data_dir), width=5, percent=80
    ).components()
    return clusters.select("doc_id", "n_shingles", "component_id")


def chat_report(conversations: DataFrame) -> DataFrame:
    """Report digests of the turns and loss-span text parsed from each formatted conversation."""
    formatted = col("formatted")
    parsed = chat.format_conversations(conversations).withColumns(
        {
            "turns": chat.parse_conversation(formatted),
            "trained": array_join(
                chat.extract_span_texts(formatted, col("loss_spans")), ""
            ),
        }
    )
    transcript_expr = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript_expr}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "n_escaped",
    )


def encoding_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report digests of each document's byte-level BPE token ids and their decoded text."""
    ranks = bpe.read_ranks(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = bpe.encode(read_corpus(spark, data_dir), ranks).selectExpr(
        "doc_id", "length(ids) div 4 AS n_tokens", "sha2(ids, 256) AS ids_sha256", "ids"
    )
    return bpe.decode(encoded, ranks).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's article text and the number of lines removed, by reason."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_shared",
        "n_furniture",
    )
