"""Entry point for ``python -m orderlapse`` and for spark-submit."""

from orderlapse.cli import main

if __name__ == "__main__":
    main()
