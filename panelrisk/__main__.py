"""Entry point for ``python -m panelrisk`` and ``spark-submit``."""

from panelrisk.cli import main

if __name__ == "__main__":
    main()
