"""Entry point for ``python -m reeltrack`` and ``spark-submit``."""

from reeltrack.cli import main

if __name__ == "__main__":
    main()
