"""Writers: tables under write dispositions, and files."""
