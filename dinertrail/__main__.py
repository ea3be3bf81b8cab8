"""Entry point for ``python -m dinertrail`` and ``spark-submit``."""

from dinertrail.cli import main

if __name__ == "__main__":
    main()
