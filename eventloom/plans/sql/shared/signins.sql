signins AS (
    SELECT *, event_type IN ('acces_refuse', 'signin_denied') AS failed FROM event_archive
    WHERE event_type IN ('acces_accorde', 'signin_ok', 'acces_refuse', 'signin_denied')
)
