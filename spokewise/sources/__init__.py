"""Where data comes from and goes to: tables, exports, feeds, landing folders."""
