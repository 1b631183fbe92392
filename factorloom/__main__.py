"""CLI entry point: ``python -m factorloom --help``."""

from factorloom.cli import main

main()
