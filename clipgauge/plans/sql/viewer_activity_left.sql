SELECT user_id, user_name, action_id IS NOT NULL AS has_action, action_type, action_date
FROM viewers LEFT JOIN viewer_actions USING (user_id)
