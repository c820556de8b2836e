"""Entry point for ``python -m kinledger`` and ``spark-submit``."""

from kinledger.cli import main

if __name__ == "__main__":
    main()
