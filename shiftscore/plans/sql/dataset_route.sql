SELECT archive, CASE WHEN lower(archive) LIKE '%oak%' THEN 'oak'
    WHEN lower(archive) LIKE '%coaching%' THEN 'coachings'
    WHEN lower(archive) LIKE '%observasi%' OR lower(archive) LIKE '%observation%' THEN 'observations'
    ELSE 'findings' END AS dataset FROM export_archives
