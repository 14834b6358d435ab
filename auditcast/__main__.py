"""Entry point for ``python -m auditcast`` and for ``spark-submit``."""

from auditcast.cli import main

if __name__ == "__main__":
    main()
