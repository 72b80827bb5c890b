SELECT path, dataset || '/raw/' || coalesce(lo || '_' || hi, 'undated') || '.json' AS batch_path FROM load_manifest
