"""``python -m upswell.llm COMMAND INPUT OUTPUT``: run one text operator from a Parquet table into a new folder."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upswell import build_session, scratch_scope
from upswell.llm import bpe
from upswell.llm.chat_format import format_conversations, format_segments
from upswell.llm.chat_layouts import canonical_turns
from upswell.llm.exact_dedup import drop_exact_duplicates
from upswell.llm.html_examples import generate_example_pages
from upswell.llm.html_extraction import extract_main_text, fit_extractor
from upswell.llm.language_id import fit_language_model, identify_language
from upswell.llm.mixing import Mixture, mix_sources
from upswell.llm.quality import apply_quality_rules
from upswell.llm.repeats import remove_duplicate_substrings
from upswell.llm.simhash import drop_near_duplicates
from upswell.llm.token_files import write_tokens


def _extract_html(pages: DataFrame, options: Namespace) -> DataFrame:
    """Add the main text of each page's html."""
    spark = pages.sparkSession
    labelled = (
        spark.read.parquet(options.labelled)
        if options.labelled
        else generate_example_pages(spark)
    )
    return extract_main_text(pages, fit_extractor(labelled)).drop("html")


def _format_chats(records: DataFrame, options: Namespace) -> DataFrame:
    """Write conversations as training text, from JSON records or from a table of turns."""
    turns = canonical_turns(records) if "record" in records.columns else records
    if options.segment_bytes is None:
        return format_conversations(turns)
    return format_segments(turns, options.segment_bytes)


def _judge_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add quality signals, verdicts and the text without boilerplate."""
    return apply_quality_rules(docs, host=F.expr(options.host))


def _identify_language(docs: DataFrame, options: Namespace) -> DataFrame:
    """Learn from the documents that have a lang, and predict it for all."""
    return identify_language(docs, fit_language_model(docs))


def _drop_copies(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each identical text."""
    return drop_exact_duplicates(docs)


def _drop_near_copies(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of close fingerprints."""
    return drop_near_duplicates(docs, max_distance=options.max_distance)


def _remove_repeats(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add the spans of passages that occur more than once, and the bytes that remain."""
    return remove_duplicate_substrings(docs, options.min_bytes)


def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    return mix_sources(
        docs,
        Mixture(dict(options.weight), options.budget, options.max_rate, options.seed),
    )


def _encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each text's byte-level BPE ids."""
    return bpe.encode(docs, options.ranks)


def _write_tokens(docs: DataFrame, options: Namespace) -> None:
    """Write all texts as compressed token files."""
    write_tokens(docs, options.output, options.tokenizer, options.end_id)


def _weight(text: str) -> tuple[str, float]:
    source, _, weight = text.rpartition("=")
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m upswell.llm", description="Prepare text for language models."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[DataFrame, Namespace], DataFrame | None],
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        own.add_argument("input", help="Parquet table to read")
        own.add_argument("output", help="new folder for the result")
        own.set_defaults(run=run)
        return own

    command(_extract_html).add_argument(
        "--labelled", help="table of html and main_text (default: generated pages)"
    )
    command(_format_chats).add_argument(
        "--segment-bytes", type=int, help="cut conversations into rows about this long"
    )
    command(_judge_quality).add_argument(
        "--host", default="source", help="SQL for a document's host (default: source)"
    )
    command(_identify_language)
    command(_drop_copies)
    command(_drop_near_copies).add_argument(
        "--max-distance", type=int, default=4, help="differing bits (default: 4)"
    )
    command(_remove_repeats).add_argument(
        "--min-bytes", type=int, default=200, help="shortest repeat (default: 200)"
    )
    mix = command(_mix)
    mix.add_argument(
        "--weight",
        type=_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mix.add_argument(
        "--budget",
        type=float,
        default=Mixture.budget,
        help="size of the mix, in corpora",
    )
    mix.add_argument(
        "--max-rate",
        type=float,
        default=Mixture.max_rate,
        help="most repetitions of a source",
    )
    mix.add_argument("--seed", type=int, default=Mixture.seed)
    command(_encode).add_argument(
        "--ranks", required=True, help="rank file in tiktoken's format"
    )
    tokens = command(_write_tokens)
    tokens.add_argument(
        "--tokenizer", required=True, help="JSON file of the tokenizers library"
    )
    tokens.add_argument(
        "--end-id", type=int, required=True, help="id that ends each document"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments`` name, by default those of the process."""
    options = _build_parser().parse_args(arguments)
    with scratch_scope():
        result = options.run(build_session().read.parquet(options.input), options)
        if result is not None:
            result.write.parquet(options.output)
