"""Entry point for `python -m tallyfork` and for spark-submit."""

from tallyfork.cli import main

if __name__ == "__main__":
    main()
