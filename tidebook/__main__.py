"""CLI entry point for ``python -m tidebook``."""

from tidebook.cli import main

if __name__ == "__main__":
    main()
