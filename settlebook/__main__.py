"""Entry point for ``python -m settlebook`` and for spark-submit."""

from settlebook.cli import main

if __name__ == "__main__":
    main()
