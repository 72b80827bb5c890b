SELECT path, hi AS mark FROM lake_objects LEFT JOIN raw_objects USING (path)
