"""CLI entry point. Run `python -m kerbline <job> ...`, or pass this file to spark-submit."""

from kerbline.cli import main

if __name__ == "__main__":
    main()
