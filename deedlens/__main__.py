"""Entry point for ``python -m deedlens`` and ``spark-submit``."""

from deedlens.cli import main

if __name__ == "__main__":
    main()
