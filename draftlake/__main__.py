"""Entry point for `python -m draftlake` and spark-submit."""

from draftlake.cli import main

if __name__ == "__main__":
    main()
