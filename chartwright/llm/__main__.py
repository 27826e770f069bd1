"""Command-line interface: ``python -m chartwright.llm <query> <data folder> [options]``."""

import argparse
from collections.abc import Sequence

from chartwright.cli import run_command
from chartwright.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        argparse.ArgumentParser(
            prog="chartwright.llm", description="Run a corpus operator."
        ),
        QUERIES,
        argv,
    )


if __name__ == "__main__":
    main()
