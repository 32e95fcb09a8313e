"""Column expressions that behave the same with ANSI mode on or off, in any session time zone."""
