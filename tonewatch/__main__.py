"""Entry point for `python -m tonewatch` and for spark-submit."""

from tonewatch.cli import main

if __name__ == "__main__":
    main()
