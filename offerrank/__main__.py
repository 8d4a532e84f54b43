"""Entry point for `python -m offerrank` and spark-submit."""

from offerrank.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
