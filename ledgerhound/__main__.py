"""Command-line entry point for ``python -m ledgerhound`` and ``spark-submit``."""

from ledgerhound.cli import main

if __name__ == "__main__":
    main()
