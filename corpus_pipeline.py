"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve their
input columns, including extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from postflow.llm.corpus import filter_by_verdicts, read_corpus
from postflow.llm.exact_copies import find_exact_duplicates
from postflow.llm.language import filter_by_language, fit_language_profiles
from postflow.llm.near_copies import JaccardJoin
from postflow.llm.personal_data import redact_personal_data
from postflow.llm.reports import build_packed_pieces
from postflow.storage import Folder, CommitManager, run_folder, scratch_scope


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters, or matches no labelled language.

    A null ``lang`` alone does not drop a row. If no row is labelled, every text that contains a
    letter is kept.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the one row with the largest id.

    Null text is treated as empty. A row with a null id is kept only if no duplicate has an id.
    """
    return filter_by_verdicts(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard threshold 0.8).

    Texts without words never match. Rows with the same id and text are deduplicated to one.
    """
    return filter_by_verdicts(docs, JaccardJoin(docs, width=5, percent=80).components())


def redact_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack its pieces, with their ids, into 2,048-token sequences."""
    return build_packed_pieces(docs)


STAGES = [
    ("language_id", drop_unknown_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage's output is committed atomically and read back by the next, so losing an executor
    recomputes at most one stage. A stage's scratch tables are deleted when it finishes.

    Outputs are retained in ``work_dir``, which must be dedicated to this corpus, and an interrupted
    run resumes from there. Without it, they are written under ``spark.checkpoint.dir`` and each is
    deleted once the next is committed.
    """
    folder = Folder(spark, work_dir) if work_dir else run_folder(spark, "corpus")
    commit_manager = CommitManager(folder)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if not (folder / name).exists():
            with scratch_scope():
                commit_manager.commit(stage(spark, docs, sf_dir), name)
        if not work_dir:
            commit_manager.remove(set(folder.names()) - {name})
        docs = spark.read.parquet((folder / name).path)
    return docs
