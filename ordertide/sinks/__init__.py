"""Writers that publish report tables per store."""
