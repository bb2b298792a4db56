"""Reading archives: XML held as text lines, typed tables, and a JDBC sink."""
