"""Product-level analytics for clicks, orders and payments."""
