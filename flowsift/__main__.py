"""Entry point for `python -m flowsift` and for spark-submit."""

from flowsift.cli import main

if __name__ == "__main__":
    main()
