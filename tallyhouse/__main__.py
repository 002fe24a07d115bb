"""Entry point for `python -m tallyhouse` and `spark-submit tallyhouse/__main__.py`."""

from tallyhouse.cli import main

if __name__ == "__main__":
    main()
