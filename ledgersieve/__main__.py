"""Run as ``python -m ledgersieve``, or pass this file to ``spark-submit``."""

from ledgersieve.cli import main

if __name__ == "__main__":
    main()
