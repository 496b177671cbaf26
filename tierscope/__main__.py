"""CLI entry point for `python -m tierscope`."""

from tierscope.cli import main

main()
