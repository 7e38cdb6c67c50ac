"""Run one text operator on a Parquet table, and write its result as a new table or a web archive."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.errors import PricewrightError
from pricewright.llm import queries
from pricewright.llm.chat import ChatTemplate, format_chats
from pricewright.llm.decontamination import cut_contaminated_spans, drop_contaminated
from pricewright.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from pricewright.llm.pseudonyms import pseudonymize
from pricewright.llm.quality import clean_lines
from pricewright.llm.secret_scan import redact_secrets
from pricewright.llm.simhash import drop_near_duplicates
from pricewright.llm.substrings import remove_repeated_passages
from pricewright.llm.support.columns import wrap_documents, unwrap_documents
from pricewright.llm.toxicity import drop_toxic, train_toxicity_model
from pricewright.llm.warc.reading import Archive
from pricewright.llm.warc.writing import write_archive
from pricewright.session import build_session
from pricewright.sources.tables import read_table, write_table

# Maps each input table option to the table's required columns.
_INPUTS = {
    "documents": "doc_id and text",
    "pages": "page_id, url and html",
    "turns": "conv_id, turn, role and text",
    "urls": "url",
}


def _clean_documents(docs: DataFrame, _: Namespace) -> DataFrame:
    return unwrap_documents(
        clean_lines(wrap_documents(docs)).filter("kept"), F.col("clean_text")
    )


def _remove_repeated_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    return unwrap_documents(
        remove_repeated_passages(wrap_documents(docs), args.width), F.col("kept_text")
    )


def _deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, args.bits)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    decontaminate = cut_contaminated_spans if args.spans else drop_contaminated
    return decontaminate(
        docs, read_table(docs.sparkSession, args.benchmark), args.width
    )


def _drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    return drop_toxic(
        docs,
        train_toxicity_model(docs, read_table(docs.sparkSession, args.labels)),
        args.threshold,
    )


def _fetch_pages(urls: DataFrame, args: Namespace) -> DataFrame:
    archive = Archive(urls.sparkSession, args.archive)
    return archive.read(archive.captures_of_urls(urls))


def _format_chats(turns: DataFrame, args: Namespace) -> DataFrame:
    return format_chats(turns, ChatTemplate(train_on_end=args.train_on_end))


def _pack_sequences(docs: DataFrame, args: Namespace) -> DataFrame:
    pieces = tokenize_and_split(docs, args.tokenizer, args.end_id, args.capacity)
    return assemble_sequences(pack_pieces(pieces, args.capacity))


def _pseudonymize(docs: DataFrame, _: Namespace) -> DataFrame:
    return pseudonymize(
        docs, docs.sparkSession.conf.get(queries.PSEUDONYM_KEY_SETTING, "").encode()
    )


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets an ``operator(df, args)`` and a ``write`` function for its output."""
    parser = ArgumentParser(prog="pricewright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        summary: str,
        operator: Callable[[DataFrame, Namespace], DataFrame],
        input_name: str = "documents",
    ) -> ArgumentParser:
        cmd = subparsers.add_parser(name, help=summary, description=summary)
        cmd.add_argument(
            f"--{input_name}",
            dest="table",
            required=True,
            help=f"a Parquet table with {_INPUTS[input_name]}",
        )
        cmd.add_argument("--output", required=True, help="the folder to write to")
        cmd.set_defaults(operator=operator, write=write_table)
        return cmd

    add_command(
        "clean",
        "remove lines that are not prose, and documents that lose too much",
        _clean_documents,
    )
    add_command(
        "redact", "replace credentials by a mark", lambda docs, _: redact_secrets(docs)
    )
    add_command(
        "pseudonymize",
        f"replace personal identifiers, with the key in {queries.PSEUDONYM_KEY_SETTING}",
        _pseudonymize,
    )

    dedup_cmd = add_command(
        "deduplicate", "keep one document of each group of near copies", _deduplicate
    )
    dedup_cmd.add_argument(
        "--bits",
        type=int,
        default=queries.MAX_BIT_DISTANCE,
        help="how far fingerprints may differ",
    )

    repeats_cmd = add_command(
        "cut-repeats",
        "cut out every passage that occurs more than once",
        _remove_repeated_passages,
    )
    repeats_cmd.add_argument(
        "--width",
        type=int,
        default=queries.PASSAGE_WINDOW,
        help="the fewest words of a passage",
    )

    decontam_cmd = add_command(
        "decontaminate", "drop the documents that hold benchmark text", _decontaminate
    )
    decontam_cmd.add_argument(
        "--benchmark", required=True, help="a Parquet table with item_id and text"
    )
    decontam_cmd.add_argument(
        "--width",
        type=int,
        default=queries.BENCHMARK_WINDOW,
        help="the words of a window",
    )
    decontam_cmd.add_argument(
        "--spans", action="store_true", help="cut the benchmark text out instead"
    )

    toxic_cmd = add_command(
        "drop-toxic",
        "learn from labels, and drop the documents that score high",
        _drop_toxic,
    )
    toxic_cmd.add_argument(
        "--labels", required=True, help="a Parquet table with doc_id and toxic"
    )
    toxic_cmd.add_argument(
        "--threshold",
        type=float,
        default=queries.TOXICITY_THRESHOLD,
        help="the lowest score to drop",
    )

    pack_cmd = add_command(
        "pack", "tokenize and pack into training sequences", _pack_sequences
    )
    pack_cmd.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    pack_cmd.add_argument(
        "--end-id", type=int, required=True, help="the token that ends a document"
    )
    pack_cmd.add_argument(
        "--capacity",
        type=int,
        default=queries.SEQUENCE_TOKENS,
        help="the tokens of a sequence",
    )

    chats_cmd = add_command(
        "format-chats",
        "render conversations with a template and a loss mask",
        _format_chats,
        "turns",
    )
    chats_cmd.add_argument(
        "--train-on-end",
        action="store_true",
        help="put the end of a trained turn under the mask",
    )

    archive_cmd = add_command(
        "archive",
        "write pages into an indexed web archive",
        lambda pages, _: pages,
        "pages",
    )
    archive_cmd.set_defaults(write=write_archive)

    fetch_cmd = add_command(
        "fetch", "read the pages of some URLs from a web archive", _fetch_pages, "urls"
    )
    fetch_cmd.add_argument("--archive", required=True, help="the folder of the archive")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = build_parser().parse_args(argv)
    try:
        args.write(
            args.operator(read_table(build_session(), args.table), args), args.output
        )
    except PricewrightError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
