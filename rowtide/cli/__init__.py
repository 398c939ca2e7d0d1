"""Command-line interface: ``arguments`` defines each command's options and ``commands`` implements the commands."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from rowtide.cli.arguments import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    args.command(args)
