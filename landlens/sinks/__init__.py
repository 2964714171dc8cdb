"""Writers: gated publishing and table exports."""
