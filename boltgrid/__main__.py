"""Command-line entry point."""

from boltgrid.cli import main

if __name__ == "__main__":
    main()
