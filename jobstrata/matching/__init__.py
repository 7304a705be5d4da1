"""Entity resolution and similarity search for postings and companies."""
