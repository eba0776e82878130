"""Column expressions: text parsing, time arithmetic, safe division and compass headings."""
