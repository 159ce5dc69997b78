"""CLI entry point for ``python -m comarca`` and ``spark-submit comarca/__main__.py``."""

from comarca.cli import main

if __name__ == "__main__":
    main()
