"""CLI entry point for the corpus operators."""

from boltgrid.llm.cli import main

if __name__ == "__main__":
    main()
