"""CLI entry point for ``python -m panelcast`` and ``spark-submit panelcast/__main__.py``."""

from panelcast.cli import main

if __name__ == "__main__":
    main()
