"""Entry point for `python -m tallyfork.llm` and for spark-submit."""

from tallyfork.llm.cli import main

if __name__ == "__main__":
    main()
