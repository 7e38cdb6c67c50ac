"""Command-line interface."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pricewright.cli.arguments import build_parser
from pricewright.errors import PricewrightError
from pricewright.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and await its streaming query, if any. Return exit code 1 on ``PricewrightError``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        if query := args.command(build_session(args.master, dict(args.conf)), args):
            query.awaitTermination()
    except PricewrightError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
