"""``python -m spokewise <module>.<job> <data_dir> <output>``: see ``spokewise.cli``."""

from spokewise.cli import main

main()
