"""Reports on the volume and timing of office visits."""
