"""Writers: tables, offline topic folders and CSV snapshot exports."""
