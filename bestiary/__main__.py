"""Entry point for ``python -m bestiary`` and ``spark-submit``."""

from bestiary.cli import main

if __name__ == "__main__":
    main()
