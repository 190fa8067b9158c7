"""The command line for corpora: ``python -m threadtrail.llm <command> DOCS OUTPUT ...``.

Every command reads a Parquet table of documents and writes a new folder. The cleaning commands keep
the table's columns, so they can be chained in any order, and a chain that stops can be taken up again
from its last output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.commands import run_command, session
from threadtrail.llm.corpus import private_name
from threadtrail.llm.language import fit_language_model, keep_identified
from threadtrail.llm.line_dedup import remove_repeated_chunks
from threadtrail.llm.packing import copy_cluster, pack_sequences, token_ids
from threadtrail.llm.pii import Policy, sanitise
from threadtrail.llm.quality import judge_quality
from threadtrail.llm.simhash import drop_near_duplicates
from threadtrail.llm.token_files import write_token_files
from threadtrail.llm.tokenizer import TextTokenizer
from threadtrail.llm.toxicity import fit_toxicity_model, score_toxicity
from threadtrail.scratch import materialize


def _read(path: str) -> DataFrame:
    return session().read.parquet(path)


def _with_original(path: str) -> DataFrame:
    """Id and text, with the whole row in ``original``, where no added column can replace its own."""
    return _read(path).select("doc_id", "text", F.struct("*").alias("original"))


def _listed(values: str) -> tuple[str, ...]:
    return tuple(filter(None, map(str.strip, values.split(","))))


def keep_languages(
    docs: str, output: str, labelled: str, languages: str = "", min_score: float = 0.35
) -> None:
    """Keep the documents in the comma-separated languages, or in any that a table's lang column teaches."""
    model = fit_language_model(_read(labelled))
    keep_identified(
        _read(docs), model, min_score, _listed(languages) or None
    ).write.parquet(output)


def keep_good(docs: str, output: str) -> None:
    """Keep the documents that pass the quality rules."""
    judged = materialize(judge_quality(_with_original(docs)).select("original", "kept"))
    judged.filter("kept").select("original.*").write.parquet(output)


def drop_toxic(docs: str, output: str, labels: str, threshold: float = 0.5) -> None:
    """Drop toxic documents, having learned from a table with the doc_id and toxic of some."""
    model = fit_toxicity_model(_read(docs), _read(labels))
    scored = score_toxicity(_with_original(docs), model, threshold)
    scored.filter(F.col("predicted") == 0).select("original.*").write.parquet(output)


def dedup_lines(docs: str, output: str, mean_lines: int = 3) -> None:
    """Remove the runs of lines that occur earlier in the corpus."""
    removed = private_name("removed")
    remove_repeated_chunks(_read(docs), mean_lines, removed_col=removed).drop(
        removed
    ).write.parquet(output)


def dedup_documents(
    docs: str, output: str, shingle_words: int = 4, max_distance: int = 4
) -> None:
    """Keep one document of each group of near duplicates."""
    drop_near_duplicates(_read(docs), shingle_words, max_distance).write.parquet(output)


def mask(docs: str, output: str, names: str = "", max_disclosure: float = 0.9) -> None:
    """Mask personal data, the comma-separated names, and the terms that reveal either."""
    policy = Policy(max_disclosure, names=_listed(names))
    spans = private_name("spans")
    sanitise(_read(docs), policy, spans).drop(spans).write.parquet(output)


def write_tokens(docs: str, output: str, tokenizer: str, end_id: int) -> None:
    """Encode the documents with a tokenizer.json file, and write their ids entropy-coded."""
    write_token_files(_read(docs), output, TextTokenizer(tokenizer), end_id)


def pack(
    docs: str,
    output: str,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    source_column: str = "",
) -> None:
    """Write training sequences that hold no two copies of a text, nor two documents of one source."""
    ids = token_ids(TextTokenizer(tokenizer), end_id)
    source = F.col(source_column) if source_column else F.lit(None).cast("string")
    pack_sequences(_read(docs), ids, source, copy_cluster(), capacity).write.parquet(
        output
    )


COMMANDS = (
    keep_languages,
    keep_good,
    drop_toxic,
    dedup_lines,
    dedup_documents,
    mask,
    write_tokens,
    pack,
)


def main(arguments: Sequence[str] | None = None) -> None:
    run_command("threadtrail.llm", COMMANDS, arguments)
